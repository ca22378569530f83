SELECT status, sum(amount) FILTER (isfinite(amount)) AS total_revenue, count(*) AS order_count,
       TIMESTAMP '2024-06-01' AS updated_at
FROM stored_orders
GROUP BY status
