WITH counts(field, suffix, found, expectation) AS (
    SELECT field, 'no_nulls', size - filled, NULL
    FROM (
        UNPIVOT (
            SELECT count(*) AS size, count(COLUMNS(['status', 'total_revenue', 'order_count']))
            FROM stored_summary
        ) ON * EXCLUDE (size) INTO NAME field VALUE filled
    )
    UNION ALL
    SELECT NULL, 'schema_check', 0, NULL
    UNION ALL
    SELECT NULL, 'not_empty', count(*), NULL FROM stored_summary
    UNION ALL
    SELECT 'total_revenue', 'in_range', count(*), 'at least 0' FROM stored_summary
    WHERE total_revenue < 0
    UNION ALL
    SELECT 'order_count', 'in_range', count(*), 'at least 1' FROM stored_summary
    WHERE order_count < 1
)
SELECT * REPLACE ('gold_sales_summary_' || check_name AS check_name) FROM ${suite_results}
