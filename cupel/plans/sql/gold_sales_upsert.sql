WITH fresh AS ${gold_sales_first_load}
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored_summary AS old ANTI JOIN fresh ON old.status IS NOT DISTINCT FROM fresh.status
