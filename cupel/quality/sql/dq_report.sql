SELECT run_id, layer, table_name, count(*) AS total_checks,
       count(*) FILTER (passed) AS passed_checks, count(*) FILTER (NOT passed) AS failed_checks,
       count(*) FILTER (NOT passed AND severity = 'ERROR') AS blocking_checks,
       if(blocking_checks = 0, 'PASS', 'FAIL') AS overall_status, max(checked_at) AS finished_at
FROM (SELECT DISTINCT * FROM check_log)
GROUP BY run_id, layer, table_name
