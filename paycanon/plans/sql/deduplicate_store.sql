-- Events and settled USD hundredths per squad, before and after one event is kept of each key.
WITH ranked AS (
    SELECT source_squad, CASE WHEN status = 'settled' THEN amount_usd_minor END AS usd,
        row_number() OVER (PARTITION BY idempotency_key
            ORDER BY event_timestamp DESC, amount_usd_minor DESC NULLS LAST, status) AS place
    FROM canonical_events
)
SELECT source_squad, count(*) AS stored_events, count(*) FILTER (place = 1) AS kept_events,
    count(*) FILTER (place > 1) AS removed_events, coalesce(sum(usd), 0) AS stored_usd_minor,
    coalesce(sum(usd) FILTER (place = 1), 0) AS kept_usd_minor
FROM ranked GROUP BY source_squad
