SELECT fields['item_id'].text AS item_id, fields['sku'].text AS sku,
       CASE WHEN fields['quantity'].type = 'integer' THEN fields['quantity'].whole END AS quantity,
       fields['location'].text AS location, fields['updated_at'].whole AS updated_at,
       timestamp AS ingested_at
FROM ${json_messages}
WHERE source = 'bronze' AND topic = 'inventory' AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY ingested_at DESC, sku DESC NULLS LAST, quantity DESC NULLS LAST,
             location DESC NULLS LAST, updated_at DESC NULLS LAST
) = 1
