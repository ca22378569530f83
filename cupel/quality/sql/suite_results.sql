-- Check results from the enclosing query's counts(field, suffix, found, expectation).
SELECT concat_ws('_', field, suffix) AS check_name,
       (suffix = 'not_empty') = (found > 0) AS passed,
       if(suffix = 'no_nulls', 100 * found / size, found) AS metric_value,
       (suffix = 'not_empty')::DOUBLE AS threshold,
       CASE suffix
           WHEN 'schema_check' THEN 'Absent columns: none'
           WHEN 'not_empty' THEN printf('Row count is %d, with a minimum of 1', found)
           WHEN 'no_duplicates_on_order_id'
               THEN printf($$Found %d duplicate rows on key ['order_id']$$, found)
           WHEN 'no_nulls' THEN printf($$Column '%s' has %d nulls (%.2f%%)$$,
                                       field, found, floor(10000 * found / size + 0.5) / 100)
           ELSE printf($$%d values of '%s' are not %s$$, found, field, expectation)
       END AS message,
       'ERROR' AS severity
FROM (SELECT *, greatest(max(found) OVER (), 1) AS size FROM counts)
