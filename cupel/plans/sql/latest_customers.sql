SELECT * FROM customer_records
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ingested_at DESC, name DESC NULLS LAST, email DESC NULLS LAST,
             address DESC NULLS LAST, created_at DESC NULLS LAST
) = 1
