WITH uuid(pattern) AS (
    SELECT '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'
), counts(table_name, field, pattern, found) AS (
    SELECT 'order_records', 'order_id', (FROM uuid), count(*)
    FROM order_records WHERE NOT regexp_full_match(order_id, (FROM uuid))
    UNION ALL
    SELECT 'customer_records', 'customer_id', (FROM uuid), count(*)
    FROM customer_records WHERE NOT regexp_full_match(customer_id, (FROM uuid))
    UNION ALL
    SELECT 'inventory_records', 'item_id', (FROM uuid), count(*)
    FROM inventory_records WHERE NOT regexp_full_match(item_id, (FROM uuid))
    UNION ALL
    SELECT 'payment_records', 'payment_id', (FROM uuid), count(*)
    FROM payment_records WHERE NOT regexp_full_match(payment_id, (FROM uuid))
    UNION ALL
    SELECT 'customer_records', 'email', '[^@]*@.*', count(*)
    FROM customer_records WHERE email NOT LIKE '%@%'
    UNION ALL
    SELECT 'customer_records', 'name', '.+', count(*) FROM customer_records WHERE name = ''
    UNION ALL
    SELECT 'inventory_records', 'sku', '[0-9]{13}', count(*)
    FROM inventory_records WHERE NOT regexp_full_match(sku, '[0-9]{13}')
    UNION ALL
    SELECT 'order_records', 'amount', NULL, count(*)
    FROM order_records WHERE NOT isfinite(amount) OR abs(amount - round(amount, 2)) > 0.000001
)
SELECT concat_ws('_', table_name, field, 'format') AS check_name, found = 0 AS passed,
       found::DOUBLE AS metric_value, 0::DOUBLE AS threshold,
       printf($$%d values of '%s' are not %s$$, found, field,
              coalesce('of the form ' || pattern, 'finite with at most 2 decimals')) AS message,
       'ERROR' AS severity
FROM counts
