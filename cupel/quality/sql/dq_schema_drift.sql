SELECT topic, field.key AS field_name, field.value.type AS json_type, count(*) AS message_count,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (
    SELECT topic, timestamp, unnest(map_entries(fields)) AS field
    FROM ${json_messages}
    WHERE source = 'bronze'
)
GROUP BY ALL
