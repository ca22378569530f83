WITH judged AS (
    SELECT topic, timestamp, coalesce(strlen(value), 0) AS size, fields[id_field].text AS id,
           id_field IS NOT NULL AND timestamp < TIMESTAMP '2024-04-01'
               AND (id IS NULL OR timestamp < max(timestamp) OVER (PARTITION BY topic, id)) AS expired
    FROM ${json_messages}
    LEFT JOIN (
        VALUES ('orders', 'order_id'), ('customers', 'customer_id'), ('inventory', 'item_id'),
               ('payments', 'payment_id')
    ) AS topics(topic, id_field) USING (topic)
    WHERE source = 'bronze'
)
SELECT topic, CAST(timestamp AS DATE) AS day, count(*) FILTER (NOT expired) AS kept_rows,
       count(*) FILTER (expired) AS archived_rows,
       CAST(sum(if(expired, 0, size)) AS BIGINT) AS kept_bytes,
       CAST(sum(if(expired, size, 0)) AS BIGINT) AS archived_bytes
FROM judged
GROUP BY ALL
