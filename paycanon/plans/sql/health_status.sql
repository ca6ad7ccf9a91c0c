-- ok, warn or crit from the quarantine rate (target 2, critical 5) and overdue bills (limit 30).
WITH n AS (
    SELECT (SELECT count(*) FROM canonical_events) AS events,
           (SELECT count(*) FROM quarantine_history)
           + (SELECT count(*) FROM card_feed) + (SELECT count(*) FROM transfer_feed) + (SELECT count(*) FROM bill_feed)
           - (SELECT count(*) FROM canonical_events) AS quarantined,
           (SELECT count(*) FROM canonical_events WHERE payment_type = 'bill_payment' AND status = 'pending'
              AND CAST(initiated_at AS DATE) < DATE '2026-04-01') AS overdue
), r AS (
    SELECT CASE WHEN events + quarantined = 0 THEN 0.0 ELSE quarantined * 100.0 / (events + quarantined) END AS rate,
           overdue FROM n
)
SELECT CASE WHEN rate >= 5 THEN 'crit' WHEN rate >= 2 OR overdue > 30 THEN 'warn' ELSE 'ok' END AS status,
       rate AS quarantine_rate_pct, overdue::BIGINT AS overdue_bills,
       list_filter([CASE WHEN rate >= 5 THEN 'quarantine_critical' WHEN rate >= 2 THEN 'quarantine_above_target' END,
                    CASE WHEN overdue > 30 THEN 'overdue_bills' END], lambda x: x IS NOT NULL) AS issues
FROM r
