WITH restocks AS (
    SELECT *, min({'at': ingested_at, 'quantity': quantity}) FILTER (quantity > 0) OVER (
        PARTITION BY item_id ORDER BY ingested_at DESC
    ) AS restock
    FROM ${stock_readings}
)
SELECT item_id, min(ingested_at) AS out_from, count(*) AS readings,
       restock['at'] AS restocked_at, restock.quantity AS restocked_quantity
FROM restocks
WHERE quantity = 0
GROUP BY item_id, restock
