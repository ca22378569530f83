WITH moments AS (
    SELECT * FROM customer_records
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingested_at
        ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM moments
    QUALIFY [name, email, address] IS DISTINCT FROM
            lag([name, email, address]) OVER (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT customer_id, row_number() OVER in_time AS version, name, email, address,
       ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ingested_at)
