SELECT order_id, orders.status AS order_status, amount,
       count(*) FILTER (payments.status = 'SUCCESS') AS successes,
       count(*) FILTER (payments.status = 'FAILED') AS failures,
       CASE
           WHEN count(orders.order_id) = 0 THEN 'no_order'
           WHEN successes > 1 THEN 'paid_twice'
           WHEN order_status = 'CANCELLED' AND successes = 1 THEN 'paid_cancelled'
           WHEN order_status = 'COMPLETED' AND successes = 0 THEN 'unpaid_completed'
           ELSE 'ok'
       END AS finding
FROM ${silver_dedup_latest} AS orders
FULL JOIN ${latest_payments} AS payments USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY 1, 2, 3
