WITH incoming AS (
    SELECT * FROM ${orders_with_currency}
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
                 status DESC NULLS LAST, created_at DESC NULLS LAST,
                 currency DESC NULLS LAST
    ) = 1
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM stored_orders ANTI JOIN incoming USING (order_id)
