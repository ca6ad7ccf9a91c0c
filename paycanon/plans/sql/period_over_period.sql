-- The week ending 2026-03-31T00:00Z against the week before.
WITH w AS (
    SELECT (count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2026-03-24' AND event_timestamp <= TIMESTAMP '2026-03-31'))::BIGINT AS recent_events,
           (count(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2026-03-17' AND event_timestamp < TIMESTAMP '2026-03-24'))::BIGINT AS prior_events,
           coalesce(sum(amount_usd_minor) FILTER (WHERE status = 'settled' AND event_timestamp >= TIMESTAMP '2026-03-24' AND event_timestamp <= TIMESTAMP '2026-03-31'), 0) AS r,
           coalesce(sum(amount_usd_minor) FILTER (WHERE status = 'settled' AND event_timestamp >= TIMESTAMP '2026-03-17' AND event_timestamp < TIMESTAMP '2026-03-24'), 0) AS p
    FROM canonical_events
)
SELECT recent_events, prior_events,
       CASE WHEN prior_events = 0 THEN 0.0 ELSE (recent_events - prior_events) * 100.0 / prior_events END AS events_change_pct,
       r / 100.0 AS recent_settled_usd, p / 100.0 AS prior_settled_usd,
       CASE WHEN p = 0 THEN 0.0 ELSE (r - p) * 100.0 / p END AS volume_change_pct
FROM w
