-- The figures that customer segments are learned from.
SELECT customer_id, count(*) AS order_count, avg(amount) AS mean_amount,
       CAST(max(max(ingested_at)) OVER () AS DATE) - CAST(max(ingested_at) AS DATE) AS recency_days
FROM stored_orders
WHERE customer_id IS NOT NULL AND status = 'COMPLETED' AND isfinite(amount) AND amount > 0
GROUP BY customer_id
