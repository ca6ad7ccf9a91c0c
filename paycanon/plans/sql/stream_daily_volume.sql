-- Settled events per UTC day and payment type over the whole stream, late rows included.
SELECT CAST(event_timestamp AS DATE) AS event_date, payment_type,
       count(*)::BIGINT AS event_count,
       sum(amount_usd_minor) / 100.0 AS gross_volume_usd,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers
FROM canonical_events
WHERE status = 'settled'
GROUP BY 1, 2
