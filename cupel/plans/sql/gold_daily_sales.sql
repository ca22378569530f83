SELECT day, status, sum(amount) FILTER (isfinite(amount)) AS total_revenue, count(*) AS order_count
FROM ${dated_orders}
GROUP BY day, status
