WITH recoveries AS (
    SELECT *, min({'at': checked_at, 'run': run_id}) FILTER (passed) OVER (
        PARTITION BY layer, table_name, check_name ORDER BY checked_at DESC, run_id DESC
    ) AS recovery
    FROM (SELECT DISTINCT * FROM check_log)
)
SELECT layer, table_name, check_name, first(run_id ORDER BY checked_at, run_id) AS first_run_id,
       min(checked_at) AS started_at, max(checked_at) AS last_failed_at, count(*) AS failed_runs,
       recovery['at'] AS recovered_at
FROM recoveries
WHERE NOT passed
GROUP BY layer, table_name, check_name, recovery
