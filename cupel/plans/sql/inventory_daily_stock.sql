WITH states AS (
    SELECT CAST(midnight AS DATE) AS day, location, quantity
    FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) AS days(midnight)
    JOIN inventory_records ON ingested_at < midnight + INTERVAL 1 DAY
    WHERE item_id IS NOT NULL AND quantity >= 0
    QUALIFY row_number() OVER (
        PARTITION BY midnight, item_id
        ORDER BY ingested_at DESC, quantity DESC, location DESC NULLS LAST
    ) = 1
)
SELECT day, location, count(*) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) FILTER (quantity = 0) AS empty_items
FROM states
GROUP BY ALL
