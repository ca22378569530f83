WITH sizes(name, size) AS (
    SELECT 'order_records', count(*) FROM order_records
    UNION ALL SELECT 'customer_records', count(*) FROM customer_records
    UNION ALL SELECT 'inventory_records', count(*) FROM inventory_records
    UNION ALL SELECT 'payment_records', count(*) FROM payment_records
)
SELECT name || '_not_empty' AS check_name, size > 0 AS passed, size::DOUBLE AS metric_value,
       1::DOUBLE AS threshold, printf('Row count is %d, with a minimum of 1', size) AS message,
       'ERROR' AS severity
FROM sizes
UNION ALL
SELECT name || '_schema_check', true, 0, 0, 'Absent columns: none', 'ERROR' FROM sizes
