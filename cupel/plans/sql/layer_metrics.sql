SELECT unnest(['bronze', 'bronze_to_silver', 'silver', 'silver_to_gold']) AS layer,
       unnest(['read', 'parsed', 'deduplicated', 'loaded']) AS stage,
       unnest([bronze_orders, parsed_orders, latest_orders, merged_orders]) AS row_count
FROM ${order_counts}
