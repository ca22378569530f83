WITH surplus(table_name, key, copies) AS (
    SELECT 'order_records', ['order_id'], count(*) - count(DISTINCT [order_id]) FROM order_records
    UNION ALL
    SELECT 'order_records', ['order_id', 'ingested_at'],
           count(*) - count(DISTINCT (order_id, ingested_at))
    FROM order_records
    UNION ALL
    SELECT 'payment_records', ['order_id', 'status'], count(*) - count(DISTINCT (order_id, status))
    FROM payment_records
    UNION ALL
    SELECT 'inventory_records', ['sku', 'location', 'updated_at'],
           count(*) - count(DISTINCT (sku, location, updated_at))
    FROM inventory_records
)
SELECT table_name || '_no_duplicates_on_' || array_to_string(key, '_') AS check_name,
       copies = 0 AS passed, copies::DOUBLE AS metric_value, 0.0::DOUBLE AS threshold,
       printf($$Found %d duplicate rows on key ['%s']$$, copies, array_to_string(key, $$', '$$))
           AS message,
       'ERROR' AS severity
FROM surplus
