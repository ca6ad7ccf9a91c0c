-- Quarantined rows per squad across earlier runs and this run, with shares.
WITH q AS (
    SELECT squad, count(*) AS n FROM quarantine_history GROUP BY 1
    UNION ALL SELECT 'cards', (SELECT count(*) FROM card_feed) - (SELECT count(*) FROM canonical_events WHERE source_squad = 'cards')
    UNION ALL SELECT 'transfers', (SELECT count(*) FROM transfer_feed) - (SELECT count(*) FROM canonical_events WHERE source_squad = 'transfers')
    UNION ALL SELECT 'bill_payments', (SELECT count(*) FROM bill_feed) - (SELECT count(*) FROM canonical_events WHERE source_squad = 'bill_payments')
), s AS (SELECT squad, sum(n) AS rejected FROM q GROUP BY 1 HAVING sum(n) > 0)
SELECT squad, rejected::BIGINT AS rejected, rejected * 100.0 / sum(rejected) OVER () AS share_pct FROM s
