-- One row for the store and the accumulated quarantine.
WITH e AS (
    SELECT count(*) AS events,
           coalesce(sum(amount_usd_minor) FILTER (WHERE status = 'settled'), 0) / 100.0 AS settled_usd,
           count(DISTINCT customer_id) AS customers, count(DISTINCT source_squad) AS squads,
           min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
    FROM canonical_events
), q AS (
    SELECT (SELECT count(*) FROM quarantine_history)
           + (SELECT count(*) FROM card_feed) + (SELECT count(*) FROM transfer_feed) + (SELECT count(*) FROM bill_feed)
           - (SELECT count(*) FROM canonical_events) AS quarantined
)
SELECT events::BIGINT AS events, settled_usd, customers::BIGINT AS customers, squads::BIGINT AS squads,
       first_event, last_event, quarantined::BIGINT AS quarantined,
       CASE WHEN events + quarantined = 0 THEN 0.0 ELSE quarantined * 100.0 / (events + quarantined) END AS quarantine_rate_pct
FROM e, q
