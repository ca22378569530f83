-- One usable reading per item and moment.
SELECT item_id, ingested_at, min(quantity) AS quantity
FROM inventory_records
WHERE item_id IS NOT NULL AND quantity >= 0
GROUP BY ALL
