SELECT run_id, layer, table_name, check_name, metric_value,
       CASE WHEN count(*) OVER recent >= 3 THEN median(metric_value) OVER recent END AS baseline,
       coalesce(abs(metric_value - baseline) > abs(baseline) / 2, false) AS anomalous
FROM (SELECT DISTINCT * FROM check_log)
WHERE ends_with(check_name, '_not_empty') AND isfinite(metric_value)
WINDOW recent AS (
    PARTITION BY layer, table_name, check_name ORDER BY checked_at, run_id
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
