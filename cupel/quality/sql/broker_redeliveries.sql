WITH payloads AS (
    SELECT topic, count(*) AS copies, min(timestamp) AS first_sent, max(timestamp) AS last_sent
    FROM topic_messages
    WHERE value IS NOT NULL
    GROUP BY topic, value
)
SELECT topic, CAST(first_sent AS DATE) AS day, count(*) AS payloads,
       count(*) FILTER (copies > 1) AS resent_payloads,
       CAST(sum(copies - 1) AS BIGINT) AS surplus_messages, max(copies) AS max_copies,
       max(epoch_us(last_sent) - epoch_us(first_sent)) / 1e6 AS max_span_seconds
FROM payloads
GROUP BY ALL
