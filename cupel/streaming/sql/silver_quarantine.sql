SELECT key, value, timestamp, CASE
    WHEN regexp_full_match(coalesce(value, ''), '[ \t\n\v\f\r]*') THEN 'empty_payload'
    WHEN fields IS NULL THEN 'unparseable'
    WHEN fields['order_id'].text IS NULL THEN 'missing_key'
    WHEN fields['amount'].type NOT IN ('null', 'integer', 'float')
      OR fields['created_at'].type NOT IN ('null', 'integer', 'float') THEN 'type_mismatch'
    WHEN NOT isfinite(fields['amount'].number) THEN 'non_finite'
END AS reason
FROM ${json_messages}
WHERE source = 'bronze' AND topic = 'orders' AND reason IS NOT NULL
