SELECT * FROM payment_records
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY ingested_at DESC, order_id DESC NULLS LAST, method DESC NULLS LAST,
             status DESC NULLS LAST, processed_at DESC NULLS LAST
) = 1
