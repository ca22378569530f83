SELECT coalesce(fresh.status, old.status) AS status,
       CASE WHEN was IS NULL THEN 'inserted' WHEN order_count IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       total_revenue, order_count
FROM ${gold_sales_first_load} AS fresh
FULL JOIN (SELECT DISTINCT status, true AS was FROM stored_summary) AS old
    ON fresh.status IS NOT DISTINCT FROM old.status
