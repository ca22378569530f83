WITH moments AS (
    SELECT order_id, ingested_at, max(status) AS status
    FROM order_records
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT * FROM moments
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at)
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER in_time AS to_status,
           (epoch_us(lead(ingested_at) OVER in_time) - epoch_us(ingested_at)) / 1e6 AS duration
    FROM spells
    WINDOW in_time AS (PARTITION BY order_id ORDER BY ingested_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
