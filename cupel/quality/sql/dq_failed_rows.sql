SELECT order_id, 'silver_orders_' || name AS check_name, customer_id, amount, status, ingested_at
FROM stored_orders, unnest([
    CASE WHEN customer_id IS NULL THEN 'customer_id_no_nulls' END,
    CASE WHEN amount IS NULL THEN 'amount_no_nulls' END,
    CASE WHEN status IS NULL THEN 'status_no_nulls' END,
    CASE WHEN amount < 0 THEN 'amount_in_range' END,
    CASE WHEN status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED') THEN 'status_allowed_values' END
]) AS broken(name)
WHERE name IS NOT NULL
