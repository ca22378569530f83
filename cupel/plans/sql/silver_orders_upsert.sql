WITH incoming AS ${silver_orders_first_load}
SELECT * FROM incoming
UNION ALL
SELECT * FROM stored_orders ANTI JOIN incoming USING (order_id)
