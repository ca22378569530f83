SELECT orders.*, name, email, address, customers.customer_id IS NOT NULL AS customer_found
FROM ${silver_dedup_latest} AS orders
LEFT JOIN ${latest_customers} AS customers ON orders.customer_id = customers.customer_id
