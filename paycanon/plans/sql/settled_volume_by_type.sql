-- Settled USD per payment type and its share.
SELECT payment_type, usd / 100.0 AS settled_usd,
       CASE WHEN sum(usd) OVER () <> 0 THEN usd * 100.0 / sum(usd) OVER () END AS share_pct
FROM (SELECT payment_type, coalesce(sum(amount_usd_minor), 0) AS usd
      FROM canonical_events WHERE status = 'settled' GROUP BY 1) t
