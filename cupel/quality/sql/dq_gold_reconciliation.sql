SELECT coalesce(silver.status, gold.status) AS status,
       coalesce(silver.order_count, 0) AS silver_count,
       coalesce(silver.total_revenue, 0) AS silver_revenue,
       coalesce(gold.size, 0) AS gold_rows,
       CAST(coalesce(gold.orders, 0) AS BIGINT) AS gold_count,
       coalesce(gold.revenue, 0) AS gold_revenue,
       CASE
           WHEN gold_rows = 0 THEN 'missing_in_gold'
           WHEN silver_count = 0 THEN 'missing_in_silver'
           WHEN gold_rows > 1 THEN 'repeated'
           WHEN silver_count <> gold_count OR abs(silver_revenue - gold_revenue) > 0.01
               THEN 'different'
           ELSE 'ok'
       END AS finding
FROM ${gold_sales_first_load} AS silver
FULL JOIN (
    SELECT status, count(*) AS size, sum(order_count) AS orders,
           sum(total_revenue) FILTER (isfinite(total_revenue)) AS revenue
    FROM stored_summary
    GROUP BY status
) AS gold ON silver.status IS NOT DISTINCT FROM gold.status
