-- Events of 2026-02-01..2026-03-15 from cards and transfers, settled or failed.
SELECT event_id, source_squad, status, event_date, event_timestamp, amount_minor, currency,
       amount_usd_minor, customer_id
FROM canonical_events
WHERE event_date BETWEEN DATE '2026-02-01' AND DATE '2026-03-15'
  AND source_squad IN ('cards', 'transfers') AND status IN ('settled', 'failed')
