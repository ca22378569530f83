SELECT 'orders_customer' AS relation, customer_id AS missing_id, count(*) AS child_rows,
       min(ingested_at) AS first_seen
FROM order_records ANTI JOIN customer_records USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'payments_order', order_id, count(*), min(ingested_at)
FROM payment_records
ANTI JOIN order_records USING (order_id)
ANTI JOIN stored_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
