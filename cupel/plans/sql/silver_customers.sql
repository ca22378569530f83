SELECT fields['customer_id'].text AS customer_id, fields['name'].text AS name,
       fields['email'].text AS email, fields['address'].text AS address,
       fields['created_at'].whole AS created_at, timestamp AS ingested_at
FROM ${json_messages}
WHERE source = 'bronze' AND topic = 'customers' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ingested_at DESC, name DESC NULLS LAST, email DESC NULLS LAST,
             address DESC NULLS LAST, created_at DESC NULLS LAST
) = 1
