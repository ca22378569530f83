WITH topics(topic) AS (VALUES ('orders'), ('customers'), ('inventory'), ('payments')),
messages AS (
    SELECT topic, CAST(timestamp AS DATE) AS day, timestamp
    FROM bronze_events SEMI JOIN topics USING (topic)
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM messages
), counts AS (
    SELECT topic, day, count(timestamp) AS row_count
    FROM (SELECT unnest((SELECT list(topic) FROM topics)) AS topic, day FROM days)
    LEFT JOIN messages USING (topic, day)
    GROUP BY ALL
)
SELECT *, avg(row_count) OVER previous_week AS prior_mean,
       row_count >= 1 AND row_count >= coalesce(prior_mean, 0) / 2 AS passed
FROM counts
WINDOW previous_week AS (PARTITION BY topic ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
