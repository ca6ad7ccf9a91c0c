-- Failures per squad and reason since 2026-03-25, rate rounded half up, first 50.
SELECT source_squad, status_reason, failures, total_events,
       ((failures * 20000 + total_events) // (2 * total_events)) / 100.0 AS failure_rate_pct
FROM (
    SELECT source_squad, coalesce(status_reason, '(none)') AS status_reason,
           (count(*) FILTER (WHERE status = 'failed'))::BIGINT AS failures,
           count(*)::BIGINT AS total_events
    FROM canonical_events
    WHERE event_timestamp >= TIMESTAMP '2026-03-25 00:00:00'
    GROUP BY 1, 2
) g
WHERE failures > 0
ORDER BY failures DESC, source_squad, status_reason
LIMIT 50
