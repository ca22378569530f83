WITH counts(field, suffix, found, expectation) AS (
    SELECT field, 'no_nulls', size - filled, NULL
    FROM (
        UNPIVOT (
            SELECT count(*) AS size, count(COLUMNS(['order_id', 'customer_id', 'amount', 'status']))
            FROM stored_orders
        ) ON * EXCLUDE (size) INTO NAME field VALUE filled
    )
    UNION ALL
    SELECT NULL, 'schema_check', 0, NULL
    UNION ALL
    SELECT NULL, 'not_empty', count(*), NULL FROM stored_orders
    UNION ALL
    SELECT NULL, 'no_duplicates_on_order_id', count(*) - count(DISTINCT [order_id]), NULL
    FROM stored_orders
    UNION ALL
    SELECT 'amount', 'in_range', count(*), 'at least 0' FROM stored_orders WHERE amount < 0
    UNION ALL
    SELECT 'status', 'allowed_values', count(*), $$one of ['PENDING', 'COMPLETED', 'CANCELLED']$$
    FROM stored_orders
    WHERE status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED')
)
SELECT * REPLACE ('silver_orders_' || check_name AS check_name) FROM ${suite_results}
