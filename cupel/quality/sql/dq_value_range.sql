WITH counts(table_name, field, expectation, found) AS (
    SELECT 'order_records', 'amount', 'at least 10 and at most 500', count(*)
    FROM order_records WHERE amount NOT BETWEEN 10 AND 500
    UNION ALL
    SELECT 'order_records', 'created_at', 'at least 1', count(*)
    FROM order_records WHERE created_at < 1
    UNION ALL
    SELECT 'inventory_records', 'quantity', 'at least 0 and at most 100', count(*)
    FROM inventory_records WHERE quantity NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'payment_records', 'processed_at', 'at most 4102444800', count(*)
    FROM payment_records WHERE processed_at > 4102444800
)
SELECT concat_ws('_', table_name, field, 'in_range') AS check_name, found = 0 AS passed,
       found::DOUBLE AS metric_value, 0::DOUBLE AS threshold,
       printf($$%d values of '%s' are not %s$$, found, field, expectation) AS message,
       'ERROR' AS severity
FROM counts
UNION ALL
SELECT 'order_records_discount_in_range', false, 0, 0,
       $$Column 'discount' does not exist in 'order_records'$$, 'ERROR'
