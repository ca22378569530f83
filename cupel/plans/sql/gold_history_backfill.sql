WITH closing AS (
    SELECT CAST(midnight AS DATE) AS day, order_id, status, amount
    FROM generate_series(DATE '2024-02-29', DATE '2024-04-30', INTERVAL 1 DAY) AS days(midnight)
    JOIN (FROM stored_orders UNION ALL FROM order_records) ON CAST(ingested_at AS DATE) <= midnight
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY midnight, order_id
        ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
                 status DESC NULLS LAST
    ) = 1
), steps AS (
    SELECT today.*, eve.status AS status_before, eve.order_id IS NULL AS is_new,
           NOT is_new AND today.status IS DISTINCT FROM eve.status AS moved
    FROM closing AS today
    LEFT JOIN closing AS eve ON eve.order_id = today.order_id AND eve.day = today.day - 1
    WHERE today.day >= DATE '2024-03-01'
)
SELECT day, status, sum(amount) FILTER (isfinite(amount)) AS total_revenue,
       count(order_id) AS order_count, count(*) FILTER (is_new) AS new_orders,
       count(*) FILTER (moved) AS moved_in, count(*) - count(order_id) AS moved_out
FROM (FROM steps UNION ALL BY NAME SELECT day, status_before AS status FROM steps WHERE moved)
GROUP BY day, status
