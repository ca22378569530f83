WITH strays(table_name, column_name, bad_value, seen) AS (
    SELECT 'order_records', 'status', status, ingested_at FROM order_records
    WHERE status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED')
    UNION ALL
    SELECT 'payment_records', 'method', method, ingested_at FROM payment_records
    WHERE method NOT IN ('CREDIT_CARD', 'PAYPAL', 'BITCOIN')
    UNION ALL
    SELECT 'payment_records', 'status', status, ingested_at FROM payment_records
    WHERE status NOT IN ('SUCCESS', 'FAILED')
)
SELECT table_name, column_name, bad_value, count(*) AS row_count, min(seen) AS first_seen,
       max(seen) AS last_seen
FROM strays
GROUP BY ALL
