WITH measured AS (
    SELECT 'customers' AS table_name, 0 AS schema_check, count(*) AS not_empty,
           count(*) - count(DISTINCT customer_id) AS no_duplicates_on_customer_id,
           100 * (count(*) - count(name)) / greatest(count(*), 1) AS name_no_nulls,
           100 * (count(*) - count(email)) / greatest(count(*), 1) AS email_no_nulls,
           count(*) FILTER (NOT contains(email, '@')) AS email_format
    FROM ${silver_customers}
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, 0 AS schema_check, count(*) AS not_empty,
           count(*) - count(DISTINCT item_id) AS no_duplicates_on_item_id,
           100 * (count(*) - count(quantity)) / greatest(count(*), 1) AS quantity_no_nulls,
           count(*) FILTER (quantity < 0) AS quantity_in_range,
           count(*) FILTER (NOT regexp_full_match(sku, '[0-9]{13}')) AS sku_format
    FROM ${silver_inventory}
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, 0 AS schema_check, count(*) AS not_empty,
           count(*) - count(DISTINCT payment_id) AS no_duplicates_on_payment_id,
           100 * (count(*) - count(order_id)) / greatest(count(*), 1) AS order_id_no_nulls,
           100 * (count(*) - count(status)) / greatest(count(*), 1) AS status_no_nulls,
           count(*) FILTER (status NOT IN ('SUCCESS', 'FAILED')) AS status_allowed_values,
           count(*) FILTER (method NOT IN ('CREDIT_CARD', 'PAYPAL', 'BITCOIN'))
               AS method_allowed_values
    FROM ${silver_payments}
)
SELECT table_name, 'silver_' || table_name || '_' || suffix AS check_name,
       CASE suffix WHEN 'not_empty' THEN metric_value >= 1 ELSE metric_value = 0 END AS passed,
       metric_value,
       if(suffix IN ('name_no_nulls', 'email_no_nulls', 'email_format', 'sku_format'),
          'WARN', 'ERROR') AS severity
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME suffix VALUE metric_value)
