-- The usable order messages of Bronze, typed, with the later field currency.
SELECT fields['order_id'].text AS order_id, fields['customer_id'].text AS customer_id,
       fields['amount'].number AS amount, fields['status'].text AS status,
       fields['created_at'].whole AS created_at, timestamp AS ingested_at,
       fields['currency'].text AS currency
FROM ${json_messages}
WHERE source = 'bronze' AND topic = 'orders' AND order_id IS NOT NULL
