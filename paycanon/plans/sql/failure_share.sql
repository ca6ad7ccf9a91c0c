-- Share of each listed failure group among the failures listed by the breakdown.
SELECT source_squad || ' | ' || status_reason AS label, failures,
       failures * 100.0 / sum(failures) OVER () AS share_pct
FROM (
    SELECT source_squad, coalesce(status_reason, '(none)') AS status_reason,
           (count(*) FILTER (WHERE status = 'failed'))::BIGINT AS failures
    FROM canonical_events
    WHERE event_timestamp >= TIMESTAMP '2026-03-25 00:00:00'
    GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE status = 'failed') > 0
    ORDER BY failures DESC, source_squad, status_reason
    LIMIT 50
) b
