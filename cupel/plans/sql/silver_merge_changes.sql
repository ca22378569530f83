WITH compared AS (
    SELECT order_id, kept, stored, concat_ws(',',
        CASE WHEN kept.customer_id IS DISTINCT FROM stored.customer_id THEN 'customer_id' END,
        CASE WHEN kept.amount IS DISTINCT FROM stored.amount THEN 'amount' END,
        CASE WHEN kept.status IS DISTINCT FROM stored.status THEN 'status' END,
        CASE WHEN kept.created_at IS DISTINCT FROM stored.created_at THEN 'created_at' END
    ) AS differing
    FROM ${silver_dedup_latest} AS kept
    LEFT JOIN stored_orders AS stored USING (order_id)
)
SELECT order_id,
       CASE
           WHEN stored.ingested_at IS NULL THEN 'insert'
           WHEN kept.ingested_at < stored.ingested_at THEN 'stale'
           WHEN differing <> '' THEN 'update'
           ELSE 'unchanged'
       END AS action,
       CASE WHEN action = 'update' THEN differing END AS changed_columns,
       stored.status AS status_before,
       if(action = 'stale', stored.status, kept.status) AS status_after,
       stored.amount AS amount_before,
       if(action = 'stale', stored.amount, kept.amount) AS amount_after
FROM compared
