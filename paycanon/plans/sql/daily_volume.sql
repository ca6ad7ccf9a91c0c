-- Settled events per UTC day and payment type since 2026-03-02 (as_of 2026-04-01 minus 30 days).
SELECT CAST(event_timestamp AS DATE) AS event_date, payment_type,
       count(*)::BIGINT AS event_count,
       sum(amount_usd_minor) / 100.0 AS gross_volume_usd,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers
FROM canonical_events
WHERE status = 'settled' AND event_timestamp >= TIMESTAMP '2026-03-02 00:00:00'
GROUP BY 1, 2
ORDER BY event_date DESC, payment_type
