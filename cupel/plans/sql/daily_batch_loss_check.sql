WITH tallies AS (
    SELECT CAST(timestamp AS DATE) AS day, 1 AS sent, 0 AS usable, 0 AS chosen
    FROM bronze_events WHERE topic = 'orders'
    UNION ALL SELECT CAST(ingested_at AS DATE), 0, 1, 0 FROM ${silver_parse_orders}
    UNION ALL SELECT CAST(ingested_at AS DATE), 0, 0, 1 FROM ${silver_orders_first_load}
)
SELECT day, count(*) FILTER (sent = 1) AS source_rows, count(*) FILTER (chosen = 1) AS delivered_rows,
       count(*) FILTER (usable = 1) - delivered_rows AS superseded_rows,
       source_rows - delivered_rows - superseded_rows AS lost_rows,
       100 * lost_rows / greatest(source_rows, 1) AS metric_value, CAST(5 AS DOUBLE) AS threshold,
       metric_value <= 5 AS passed,
       CASE WHEN day IS NULL AND source_rows > 0 THEN 'ERROR' ELSE 'WARN' END AS severity
FROM tallies
GROUP BY ROLLUP (day)
