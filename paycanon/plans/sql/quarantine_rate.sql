-- Quarantined share of all input: earlier runs plus this run's rejects (feed rows not stored).
WITH n AS (
    SELECT (SELECT count(*) FROM canonical_events) AS events,
           (SELECT count(*) FROM quarantine_history)
           + (SELECT count(*) FROM card_feed) + (SELECT count(*) FROM transfer_feed) + (SELECT count(*) FROM bill_feed)
           - (SELECT count(*) FROM canonical_events) AS quarantined
)
SELECT events::BIGINT AS events, quarantined::BIGINT AS quarantined,
       CASE WHEN events + quarantined = 0 THEN 0.0 ELSE quarantined * 100.0 / (events + quarantined) END AS quarantine_rate_pct
FROM n
