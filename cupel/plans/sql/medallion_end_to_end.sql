WITH silver AS (
    SELECT fields['order_id'].text AS order_id, fields['customer_id'].text AS customer_id,
           fields['amount'].number AS amount, fields['status'].text AS status
    FROM ${json_messages}
    WHERE source = 'broker' AND topic = 'orders'
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND isfinite(amount) AND amount >= 0
      AND status IN ('PENDING', 'COMPLETED', 'CANCELLED')
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY timestamp DESC, customer_id DESC, amount DESC, status DESC
    ) = 1
)
SELECT status, sum(amount) AS total_revenue, count(*) AS order_count FROM silver GROUP BY status
