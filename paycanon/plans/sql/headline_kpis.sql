-- Headline tiles at 2026-04-01T06:00:00Z.
SELECT count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE status = 'settled'))::BIGINT AS settled_events,
       coalesce(sum(amount_usd_minor) FILTER (WHERE status = 'settled'), 0) / 100.0 AS settled_usd,
       count(DISTINCT customer_id)::BIGINT AS customers,
       max(event_timestamp) AS latest_event,
       (epoch_us(TIMESTAMP '2026-04-01 06:00:00') - epoch_us(max(event_timestamp))) / 3600000000.0 AS hours_since_latest
FROM canonical_events
