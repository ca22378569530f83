WITH steps AS (
    SELECT unnest(['bronze_orders_to_parsed_orders', 'parsed_orders_to_latest_orders',
                   'latest_orders_to_merged_orders', 'bronze_returns_to_merged_orders']) AS name,
           unnest([bronze_orders, parsed_orders, latest_orders, bronze_returns]) AS source_rows,
           unnest([parsed_orders, latest_orders, merged_orders, merged_orders]) AS target_rows
    FROM ${order_counts}
), losses AS (
    SELECT *, if(source_rows = 0, 0, 100 * (source_rows - target_rows) / source_rows) AS loss
    FROM steps
)
SELECT name || '_row_consistency' AS check_name, loss <= 5 AS passed, loss AS metric_value,
       5::DOUBLE AS threshold,
       printf('%d rows became %d; 5.0%% may be lost', source_rows, target_rows) AS message,
       if(source_rows = 0, 'WARN', 'ERROR') AS severity, source_rows, target_rows
FROM losses
