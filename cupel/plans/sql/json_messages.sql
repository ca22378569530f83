-- The messages of Bronze and of the broker, with `fields`: a map from each top-level name to the
-- readings of its last value. The map is null unless the payload is a JSON object.
WITH messages AS (
    SELECT 'bronze' AS source, * FROM bronze_events
    UNION ALL BY NAME
    SELECT 'broker' AS source, * FROM ${decoded_messages}
), objects AS (
    SELECT DISTINCT value AS payload FROM messages WHERE try(json_type(value)) = 'OBJECT'
), tokens AS (
    SELECT payload, field.key AS name, CAST(arg_max(field.value, field.id) AS VARCHAR) AS token
    FROM objects, json_each(payload) AS field
    GROUP BY ALL
), typed AS (
    SELECT *, CASE
        WHEN token LIKE '"%' THEN 'string'
        WHEN token LIKE '{%' THEN 'object'
        WHEN token LIKE '[%' THEN 'array'
        WHEN token IN ('true', 'false') THEN 'boolean'
        WHEN token = 'null' THEN 'null'
        WHEN regexp_full_match(token, '-?\d+') THEN 'integer'
        ELSE 'float'
    END AS type
    FROM tokens
), readings AS (
    SELECT payload, map_from_entries(list((name, {
        'type': type,
        'text': CAST(token AS JSON) ->> '$',
        'number': TRY_CAST(token AS DOUBLE),
        'whole': CASE type
            WHEN 'integer' THEN TRY_CAST(token AS BIGINT)
            ELSE TRY_CAST(trunc(TRY_CAST(token AS DOUBLE)) AS BIGINT)
        END
    }))) AS fields
    FROM typed
    GROUP BY payload
)
SELECT messages.*, CASE WHEN payload IS NOT NULL THEN coalesce(fields, MAP {}) END AS fields
FROM messages
LEFT JOIN (SELECT * FROM objects LEFT JOIN readings USING (payload)) ON payload = value
