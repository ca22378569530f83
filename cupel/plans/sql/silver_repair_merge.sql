SELECT * EXCLUDE (is_new)
FROM (
    SELECT *, true AS is_new
    FROM ${silver_quarantine_replay}
    WHERE customer_id IS NOT NULL AND amount >= 0 AND status IN ('PENDING', 'COMPLETED', 'CANCELLED')
    UNION ALL
    SELECT *, false FROM ${silver_orders_upsert}
)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, is_new DESC, customer_id DESC, amount DESC, status DESC,
             created_at DESC NULLS LAST
) = 1
