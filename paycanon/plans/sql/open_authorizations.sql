-- Authorized card auths with no capture of the same correlation id; newest 20 and the total.
WITH open AS (
    SELECT * FROM canonical_events a
    WHERE event_type = 'card_auth' AND status = 'authorized'
      AND NOT EXISTS (SELECT 1 FROM canonical_events c
                      WHERE c.event_type = 'card_capture' AND c.correlation_id = a.correlation_id)
)
SELECT initiated_at, customer_id, counterparty_name, amount_minor, currency, correlation_id,
       (SELECT count(*) FROM open)::BIGINT AS open_total
FROM open
ORDER BY initiated_at DESC, correlation_id, customer_id, amount_minor
LIMIT 20
