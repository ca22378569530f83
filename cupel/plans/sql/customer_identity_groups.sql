WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email,
                    lower(trim(address, ' ')) AS address
    FROM customer_records
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT one.customer_id, other.customer_id AS neighbour
    FROM accounts AS one JOIN accounts AS other USING (email)
    WHERE email LIKE '%@%' AND email NOT LIKE '%.invalid'
    UNION
    SELECT one.customer_id, other.customer_id
    FROM accounts AS one JOIN accounts AS other USING (address)
    WHERE address <> ''
), reached AS (
    SELECT customer_id, customer_id AS member FROM accounts
    UNION
    SELECT reached.customer_id, neighbour FROM reached JOIN links ON member = links.customer_id
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
