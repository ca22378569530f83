WITH sorted AS (
    SELECT list_sort(list(amount)) AS amounts FROM stored_orders WHERE isfinite(amount)
), limits AS (
    SELECT [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted
), binned AS (
    SELECT week_start, len([cut FOR cut IN cuts IF cut < amount]) AS bin
    FROM (
        SELECT CAST(NULL AS DATE) AS week_start, amount, (FROM limits) AS cuts FROM stored_orders
        UNION ALL
        SELECT CAST(date_trunc('week', ingested_at) AS DATE), amount, (FROM limits)
        FROM order_records
    )
    WHERE isfinite(amount)
), weeks AS (
    SELECT week_start, size, [(coalesce(counts[bin], 0) + 1) / (size + 10) FOR bin IN range(10)] AS w
    FROM (SELECT week_start, count(*) AS size, histogram(bin) AS counts FROM binned GROUP BY ALL)
)
SELECT week_start, size AS row_count,
       list_sum([(w[i] - b[i]) * ln(w[i] / b[i]) FOR i IN range(1, 11)]) AS psi,
       psi > 0.1 AS drifted
FROM (SELECT *, (SELECT w FROM weeks WHERE week_start IS NULL) AS b FROM weeks)
WHERE week_start IS NOT NULL AND b IS NOT NULL
