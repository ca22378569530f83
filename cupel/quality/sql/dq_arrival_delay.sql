WITH events(topic, ingested_at, happened) AS (
    SELECT 'payments', ingested_at, processed_at FROM payment_records
    UNION ALL
    SELECT 'inventory', ingested_at, updated_at FROM inventory_records
), days AS (
    SELECT topic, CAST(ingested_at AS DATE) AS day, count(*) AS row_count,
           list_sort(list(CAST(floor(epoch(ingested_at)) AS BIGINT) - happened)) AS delays
    FROM events
    WHERE happened BETWEEN 0 AND 253402300799
    GROUP BY ALL
)
SELECT topic, day, row_count,
       len([delay FOR delay IN delays IF delay < 0]) AS early_rows,
       len([delay FOR delay IN delays IF delay > 86400]) AS late_rows,
       delays[CAST(ceil(row_count * 50 / 100) AS BIGINT)] AS p50_seconds,
       delays[CAST(ceil(row_count * 95 / 100) AS BIGINT)] AS p95_seconds,
       delays[CAST(ceil(row_count * 99 / 100) AS BIGINT)] AS p99_seconds,
       delays[-1] AS max_seconds
FROM days
