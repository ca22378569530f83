WITH customers AS (
    SELECT customer_id, date_trunc('month', make_timestamp(created_at * 1000000)) AS month,
           count(*) OVER (PARTITION BY month) AS cohort_size
    FROM ${latest_customers}
    WHERE created_at BETWEEN 0 AND 253402300799
), orders AS (
    SELECT customer_id, date_trunc('month', make_timestamp(created_at * 1000000)) AS month
    FROM ${silver_dedup_latest}
    WHERE created_at BETWEEN 0 AND 253402300799
)
SELECT CAST(customers.month AS DATE) AS cohort_month, CAST(orders.month AS DATE) AS order_month,
       cohort_size, count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       active_customers / cohort_size AS active_share
FROM customers JOIN orders USING (customer_id)
GROUP BY 1, 2, 3
