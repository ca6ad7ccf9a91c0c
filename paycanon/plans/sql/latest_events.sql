-- The 50 newest events.
SELECT event_timestamp, source_squad, event_type, status, amount_minor, currency, amount_usd_minor,
       customer_id, counterparty_id, counterparty_name, correlation_id
FROM canonical_events
ORDER BY event_timestamp DESC, event_id, raw_payload
LIMIT 50
