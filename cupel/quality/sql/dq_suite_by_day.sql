WITH metrics AS (
    UNPIVOT (
        SELECT CAST(ingested_at AS DATE) AS day, count(*) AS row_count,
               100 * avg((order_id IS NULL)::INT) AS order_id_no_nulls,
               100 * avg((customer_id IS NULL)::INT) AS customer_id_no_nulls,
               100 * avg((amount IS NULL)::INT) AS amount_no_nulls,
               100 * avg((status IS NULL)::INT) AS status_no_nulls,
               count(*) - count(DISTINCT [order_id]) AS no_duplicates_on_order_id,
               count(*) FILTER (amount < 0) AS amount_in_range,
               count(*) FILTER (status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED'))
                   AS status_allowed_values
        FROM order_records
        GROUP BY day
    ) ON * EXCLUDE (day, row_count) INTO NAME check_name VALUE metric_value
)
SELECT day, check_name, row_count, metric_value, metric_value = 0 AS passed FROM metrics
