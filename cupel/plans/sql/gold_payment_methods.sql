SELECT CASE WHEN processed_at BETWEEN 0 AND 253402300799
            THEN DATE '1970-01-01' + CAST(processed_at // 86400 AS INTEGER) END AS day,
       method, count(*) AS attempts,
       count(*) FILTER (payments.status = 'SUCCESS') AS successes,
       count(*) FILTER (payments.status = 'FAILED') AS failures,
       failures / nullif(successes + failures, 0) AS failure_rate,
       coalesce(sum(amount) FILTER (payments.status = 'SUCCESS' AND isfinite(amount)), 0)
           AS charged_amount
FROM ${latest_payments} AS payments
LEFT JOIN ${silver_dedup_latest} AS orders USING (order_id)
GROUP BY day, method
