WITH promises(topic, promised) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'amount', 'status', 'created_at']),
           ('customers', ['customer_id', 'name', 'email', 'address', 'created_at']),
           ('inventory', ['item_id', 'sku', 'quantity', 'location', 'updated_at']),
           ('payments', ['payment_id', 'order_id', 'method', 'status', 'processed_at'])
), checked AS (
    SELECT topic, promised, map_keys(fields) AS present
    FROM ${json_messages} JOIN promises USING (topic)
    WHERE source = 'bronze'
), problems(topic, problem, field_name) AS (
    SELECT topic, 'missing', name FROM checked, unnest(promised) AS names(name)
    WHERE NOT list_contains(present, name)
    UNION ALL
    SELECT topic, 'unexpected', name FROM checked, unnest(present) AS names(name)
    WHERE NOT list_contains(promised, name)
    UNION ALL
    SELECT topic, 'not_an_object', NULL FROM checked WHERE present IS NULL
)
SELECT *, count(*) AS message_count FROM problems GROUP BY ALL
