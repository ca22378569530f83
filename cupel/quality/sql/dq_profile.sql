WITH cells(column_name, text, number, whole, moment) AS (
    SELECT 'order_id', order_id, NULL::DOUBLE, NULL::BIGINT, NULL::TIMESTAMP FROM order_records
    UNION ALL SELECT 'customer_id', customer_id, NULL, NULL, NULL FROM order_records
    UNION ALL SELECT 'amount', NULL, amount, NULL, NULL FROM order_records
    UNION ALL SELECT 'status', status, NULL, NULL, NULL FROM order_records
    UNION ALL SELECT 'created_at', NULL, created_at, created_at, NULL FROM order_records
    UNION ALL SELECT 'ingested_at', NULL, NULL, NULL, ingested_at FROM order_records
), marked AS (
    SELECT *, text IS NULL AND number IS NULL AND moment IS NULL AS absent,
           CASE WHEN isfinite(number) THEN number END AS finite
    FROM cells
)
SELECT column_name, count(absent) AS row_count, count(*) FILTER (absent) AS null_count,
       count(DISTINCT (text, number, whole, moment)) FILTER (NOT absent) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_pop(finite) AS stddev_value,
       min(length(text)) AS min_length, max(length(text)) AS max_length
FROM (SELECT column_name FROM (DESCRIBE order_records)) LEFT JOIN marked USING (column_name)
GROUP BY column_name
