SELECT fields['payment_id'].text AS payment_id, fields['order_id'].text AS order_id,
       fields['method'].text AS method, fields['status'].text AS status,
       fields['processed_at'].whole AS processed_at, timestamp AS ingested_at
FROM ${json_messages}
WHERE source = 'bronze' AND topic = 'payments' AND payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY ingested_at DESC, order_id DESC NULLS LAST, method DESC NULLS LAST,
             status DESC NULLS LAST, processed_at DESC NULLS LAST
) = 1
