WITH counts AS (
    UNPIVOT (SELECT count(*) AS size, count(COLUMNS(* EXCLUDE (ingested_at))) FROM customer_records)
    ON * EXCLUDE (size) INTO NAME field VALUE filled
), nulls AS (
    SELECT field, size - filled AS absent, absent * 100 / greatest(size, 1) AS share,
           floor(absent * 10000 / greatest(size, 1) + 0.5) / 100 AS rounded
    FROM counts
)
SELECT 'customer_records_' || field || '_no_nulls' AS check_name, absent = 0 AS passed,
       share AS metric_value, 0.0::DOUBLE AS threshold,
       printf('Column ''%s'' has %d nulls (%.2f%%)', field, absent, rounded) AS message,
       'ERROR' AS severity
FROM nulls
UNION ALL
SELECT 'customer_records_phone_no_nulls', false, 0, 0,
       'Column ''phone'' does not exist in ''customer_records''', 'ERROR'
