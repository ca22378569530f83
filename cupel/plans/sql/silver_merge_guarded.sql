SELECT * EXCLUDE (is_new)
FROM (
    SELECT *, true AS is_new FROM ${silver_dedup_latest}
    UNION ALL
    SELECT *, false FROM stored_orders
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, is_new DESC) = 1
