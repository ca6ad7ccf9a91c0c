-- Rejected rows per run date and squad against the median of the 14 run dates before.
WITH c AS (
    SELECT substr(run_ts, 1, 10) AS d, squad, count(*) AS n FROM quarantine_history GROUP BY 1, 2
    UNION ALL SELECT '2026-04-01', 'cards', (SELECT count(*) FROM card_feed) - (SELECT count(*) FROM canonical_events WHERE source_squad = 'cards')
    UNION ALL SELECT '2026-04-01', 'transfers', (SELECT count(*) FROM transfer_feed) - (SELECT count(*) FROM canonical_events WHERE source_squad = 'transfers')
    UNION ALL SELECT '2026-04-01', 'bill_payments', (SELECT count(*) FROM bill_feed) - (SELECT count(*) FROM canonical_events WHERE source_squad = 'bill_payments')
), dates AS (SELECT d, row_number() OVER (ORDER BY d) AS k FROM (SELECT DISTINCT d FROM c WHERE n > 0)),
g AS (
    SELECT dates.d, k, s.squad, coalesce((SELECT sum(n) FROM c WHERE c.d = dates.d AND c.squad = s.squad), 0) AS n
    FROM dates CROSS JOIN (SELECT DISTINCT squad FROM c WHERE n > 0) s
), b AS (
    SELECT x.d, x.k, x.squad, x.n, median(y.n) AS m FROM g x LEFT JOIN g y ON x.squad = y.squad AND y.k BETWEEN x.k - 14 AND x.k - 1 GROUP BY 1, 2, 3, 4
), e AS (
    SELECT b.d, b.squad, b.n, b.m, median(abs(y.n - b.m)) AS dev FROM b LEFT JOIN g y ON b.squad = y.squad AND y.k BETWEEN b.k - 14 AND b.k - 1 GROUP BY 1, 2, 3, 4
)
SELECT d AS run_date, squad, n::BIGINT AS rejected, m::DOUBLE AS baseline, dev::DOUBLE AS deviation,
    coalesce(n > m + 5 * greatest(dev, 1), false) AS spike FROM e
