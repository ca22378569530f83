SELECT day,
       CAST(row_number() OVER (
           PARTITION BY day ORDER BY round(sum(amount), 4) DESC, customer_id
       ) AS INTEGER) AS place,
       customer_id, sum(amount) AS revenue, count(*) AS order_count
FROM ${dated_orders}
WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND isfinite(amount) AND day IS NOT NULL
GROUP BY day, customer_id
QUALIFY place <= 10
