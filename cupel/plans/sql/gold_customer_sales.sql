WITH customers AS (
    SELECT customer_id, count(*) AS order_count,
           count(*) FILTER (status = 'COMPLETED') AS completed_orders,
           count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
           coalesce(sum(amount) FILTER (status = 'COMPLETED' AND isfinite(amount)), 0) AS revenue,
           median(amount) FILTER (status = 'COMPLETED' AND isfinite(amount)) AS median_amount
    FROM stored_orders
    GROUP BY customer_id
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share FROM customers
