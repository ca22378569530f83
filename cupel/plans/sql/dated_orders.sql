-- The stored orders with the UTC date on which they were placed, null outside 1970 to 9999.
SELECT *, CASE WHEN created_at BETWEEN 0 AND 253402300799
               THEN DATE '1970-01-01' + CAST(created_at // 86400 AS INTEGER) END AS day
FROM stored_orders
