-- Pending bills due before 2026-04-01: oldest 20 and the total.
WITH o AS (SELECT * FROM canonical_events
           WHERE payment_type = 'bill_payment' AND status = 'pending'
             AND CAST(initiated_at AS DATE) < DATE '2026-04-01')
SELECT CAST(initiated_at AS DATE) AS scheduled, customer_id, counterparty_name, amount_minor, currency,
       (SELECT count(*) FROM o)::BIGINT AS overdue_total
FROM o
ORDER BY initiated_at, event_id, customer_id, amount_minor
LIMIT 20
