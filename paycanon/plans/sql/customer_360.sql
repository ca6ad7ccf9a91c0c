-- Settled activity per customer across products; the 20 largest by USD volume.
SELECT customer_id,
       (count(*) FILTER (WHERE payment_type = 'card'))::BIGINT AS card_events,
       coalesce(sum(amount_usd_minor) FILTER (WHERE payment_type = 'card'), 0) / 100.0 AS card_volume_usd,
       (count(*) FILTER (WHERE payment_type = 'transfer'))::BIGINT AS transfer_events,
       coalesce(sum(amount_usd_minor) FILTER (WHERE payment_type = 'transfer'), 0) / 100.0 AS transfer_volume_usd,
       (count(*) FILTER (WHERE payment_type = 'bill_payment'))::BIGINT AS bill_events,
       coalesce(sum(amount_usd_minor) FILTER (WHERE payment_type = 'bill_payment'), 0) / 100.0 AS bill_volume_usd,
       count(*)::BIGINT AS total_events,
       sum(amount_usd_minor) / 100.0 AS total_volume_usd,
       count(DISTINCT payment_type)::BIGINT AS products_used
FROM canonical_events
WHERE status = 'settled'
GROUP BY customer_id
ORDER BY total_volume_usd DESC NULLS LAST, customer_id
LIMIT 20
