WITH days AS (
    SELECT status, day, coalesce(total_revenue, 0) AS day_revenue, order_count
    FROM ${gold_daily_sales}
    WHERE day IS NOT NULL
)
SELECT status, day, day_revenue, sum(day_revenue) OVER week AS revenue_7d,
       sum(day_revenue) OVER (PARTITION BY status, date_trunc('month', day) ORDER BY day)
           AS month_revenue,
       CAST(sum(order_count) OVER week AS BIGINT) AS orders_7d
FROM days
WINDOW week AS (PARTITION BY status ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
