-- Every authorized card auth whose correlation id has no capture anywhere in the stream.
SELECT correlation_id, initiated_at, customer_id, amount_minor, currency
FROM canonical_events a
WHERE source_squad = 'cards' AND event_type = 'card_auth' AND status = 'authorized'
  AND NOT EXISTS (SELECT 1 FROM canonical_events c
                  WHERE c.source_squad = 'cards' AND c.event_type = 'card_capture'
                    AND c.correlation_id = a.correlation_id)
