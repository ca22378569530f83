WITH pauses AS (
    SELECT topic, timestamp, lead(timestamp) OVER (PARTITION BY topic ORDER BY timestamp) AS resumed
    FROM (SELECT DISTINCT topic, timestamp FROM bronze_events)
)
SELECT topic, timestamp AS silent_from, until AS silent_until,
       (epoch_us(until) - epoch_us(timestamp)) / 1e6 AS silent_seconds, resumed IS NULL AS ongoing
FROM (SELECT *, coalesce(resumed, max(timestamp) OVER ()) AS until FROM pauses)
WHERE silent_seconds > 3600
