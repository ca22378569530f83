WITH silver AS ${silver_orders_upsert},
silver_gate AS (
    SELECT count(*) AS size, len(list_filter([
        count(*) = 0, count(*) > count(DISTINCT [order_id]), bool_or(order_id IS NULL),
        bool_or(customer_id IS NULL), bool_or(amount IS NULL), bool_or(status IS NULL),
        bool_or(amount < 0), bool_or(status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED'))
    ], lambda broken: broken)) AS failed
    FROM silver
), fresh AS (
    SELECT status, sum(amount) FILTER (isfinite(amount)) AS total_revenue, count(*) AS order_count
    FROM silver
    WHERE (SELECT failed FROM silver_gate) = 0
    GROUP BY status
), gold AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM stored_summary AS old
    ANTI JOIN fresh ON old.status IS NOT DISTINCT FROM fresh.status
), gold_gate AS (
    SELECT count(*) AS size, CASE WHEN (SELECT failed FROM silver_gate) = 0 THEN len(list_filter([
        count(*) = 0, bool_or(status IS NULL), bool_or(total_revenue IS NULL),
        bool_or(order_count IS NULL), bool_or(total_revenue < 0), bool_or(order_count < 1)
    ], lambda broken: broken)) END AS failed
    FROM gold
)
SELECT 1 AS step, 'bronze_to_silver_orders' AS task, 'success' AS state, size AS table_rows,
       NULL AS failed_checks
FROM silver_gate
UNION ALL
SELECT 2, 'silver_data_quality_check', if(failed = 0, 'success', 'failed'), size, failed
FROM silver_gate
UNION ALL
SELECT 3, 'silver_to_gold_metrics', if(failed IS NULL, 'skipped', 'success'), size, NULL
FROM gold_gate
UNION ALL
SELECT 4, 'gold_data_quality_check',
       CASE WHEN failed = 0 THEN 'success' WHEN failed > 0 THEN 'failed' ELSE 'skipped' END,
       size, failed
FROM gold_gate
