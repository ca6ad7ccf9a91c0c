-- The earliest event of each squad.
SELECT source_squad, event_type, amount_minor, currency, amount_usd_minor, status,
       customer_id, counterparty_type, counterparty_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_squad
                                 ORDER BY event_timestamp, event_id, raw_payload) AS rn
    FROM canonical_events
) r
WHERE rn = 1
ORDER BY source_squad
