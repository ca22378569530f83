WITH RECURSIVE trimmed(status, rounds, total, kept) AS (
    SELECT status, 0, count(*), list(amount) FROM stored_orders WHERE isfinite(amount) GROUP BY 1
    UNION ALL
    SELECT status, rounds + 1, total, inside
    FROM (
        SELECT *, [amount FOR amount IN kept IF abs(amount - mean) <= 5 * deviation] AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM trimmed)
    )
    WHERE len(inside) < len(kept) AND list_min(kept) < list_max(kept)
)
SELECT status, rounds, len(kept) AS kept_count, total - len(kept) AS outlier_count,
       list_avg(kept) AS mean_amount, mean_amount - 5 * list_stddev_pop(kept) AS lower_bound,
       mean_amount + 5 * list_stddev_pop(kept) AS upper_bound
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY status)
