SELECT loaded.order_id,
       CASE
           WHEN stored.order_id IS NULL THEN 'inserted'
           WHEN loaded.ingested_at < stored.ingested_at THEN 'set_back'
           ELSE 'updated'
       END AS change,
       stored.ingested_at AS ingested_before, loaded.ingested_at AS ingested_after
FROM (SELECT * FROM ${silver_orders_upsert} EXCEPT SELECT * FROM stored_orders) AS loaded
LEFT JOIN stored_orders AS stored ON loaded.order_id = stored.order_id
