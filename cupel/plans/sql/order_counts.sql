-- The number of orders at each stage from Bronze to the merged Silver table.
WITH parsed AS ${silver_parse_orders}
SELECT (SELECT count(*) FROM bronze_events WHERE topic = 'orders') AS bronze_orders,
       (SELECT count(*) FROM parsed) AS parsed_orders,
       (SELECT count(DISTINCT order_id) FROM parsed) AS latest_orders,
       (SELECT count(*) FROM (SELECT order_id FROM parsed UNION SELECT order_id FROM stored_orders))
           AS merged_orders,
       (SELECT count(*) FROM bronze_events WHERE topic = 'returns') AS bronze_returns
