WITH layers AS (
    SELECT layer, table_name, count(*) AS total_checks, count(*) FILTER (passed) AS passed_checks,
           count(*) FILTER (NOT passed) AS failed_checks
    FROM (
        SELECT 'silver' AS layer, 'orders' AS table_name, passed FROM ${dq_suite_silver}
        UNION ALL
        SELECT 'gold', 'daily_sales_summary', passed FROM ${dq_suite_gold}
    )
    GROUP BY ALL
)
SELECT *, if(failed_checks = 0, 'PASS', 'FAIL') AS overall_status,
       CAST(max(failed_checks) OVER () > 0 AS INTEGER) AS exit_code
FROM layers
