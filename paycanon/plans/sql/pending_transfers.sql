-- Pending transfer events: newest 20 and the total.
WITH p AS (SELECT * FROM canonical_events WHERE payment_type = 'transfer' AND status = 'pending')
SELECT initiated_at, customer_id, counterparty_id, amount_minor, currency,
       (SELECT count(*) FROM p)::BIGINT AS pending_total
FROM p
ORDER BY initiated_at DESC, event_id, customer_id, amount_minor
LIMIT 20
