SELECT *
FROM unnest(CAST(['2024-03-15', '2024-04-01', '2024-05-01'] AS TIMESTAMP[])) AS moments(as_of)
JOIN (SELECT * FROM stored_orders UNION ALL SELECT * FROM order_records) ON ingested_at < as_of
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY as_of, order_id
    ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
             status DESC NULLS LAST, created_at DESC NULLS LAST
) = 1
