WITH messages AS (
    SELECT row_number() OVER () AS message, timestamp,
           coalesce(try(json_array_length(value)) = 1, false) AS wrapped,
           if(wrapped, try(json_extract(value, '$[0]')), TRY_CAST(value AS JSON)) AS payload
    FROM bronze_events
    WHERE topic = 'orders'
), fields AS (
    SELECT message, timestamp, lower(field.key) AS name,
           bool_or(wrapped OR regexp_matches(field.key, '[A-Z]')) AS changed,
           CAST(arg_max(field.value, field.id) AS VARCHAR) AS token
    FROM (SELECT * FROM messages WHERE json_type(payload) = 'OBJECT'), json_each(payload) AS field
    GROUP BY ALL
), repairs AS (
    SELECT *, CAST(token AS JSON) ->> '$' AS text, CASE
        WHEN name = 'amount' AND regexp_full_match(token, '"-?\d+(\.\d+)?"')
            THEN CAST(text AS DOUBLE)
        WHEN name = 'created_at' AND regexp_full_match(token, '"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"')
            THEN epoch(try_strptime(text, '%Y-%m-%dT%H:%M:%SZ'))
    END AS repaired, coalesce(repaired, TRY_CAST(token AS DOUBLE)) AS number,
    if(regexp_full_match(token, '-?\d+'), TRY_CAST(token AS BIGINT),
       TRY_CAST(trunc(number) AS BIGINT)) AS whole
    FROM fields
)
SELECT max(text) FILTER (name = 'order_id') AS order_id,
       max(text) FILTER (name = 'customer_id') AS customer_id,
       max(number) FILTER (name = 'amount') AS amount,
       max(text) FILTER (name = 'status') AS status,
       max(whole) FILTER (name = 'created_at') AS created_at,
       timestamp AS ingested_at
FROM repairs
GROUP BY message, timestamp
HAVING order_id IS NOT NULL AND bool_or(changed OR repaired IS NOT NULL)
