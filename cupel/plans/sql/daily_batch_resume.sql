SELECT status, sum(amount) FILTER (isfinite(amount)) AS total_revenue, count(*) AS order_count
FROM ${silver_orders_first_load}
WHERE customer_id IS NOT NULL AND amount >= 0 AND status IN ('PENDING', 'COMPLETED', 'CANCELLED')
GROUP BY status
