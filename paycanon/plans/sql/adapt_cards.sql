-- Each card row mapped to event fields, or flagged when the mapping refuses it.
SELECT source_event_id AS txn_id,
       CASE WHEN adapter_ok THEN event_type END AS event_type,
       CASE WHEN adapter_ok THEN status END AS status,
       CASE WHEN adapter_ok THEN amount_minor_v END AS amount_minor,
       CASE WHEN adapter_ok THEN currency_v END AS currency,
       CASE WHEN adapter_ok THEN customer_id END AS customer_id,
       CASE WHEN adapter_ok THEN counterparty_id END AS counterparty_id,
       CASE WHEN adapter_ok THEN counterparty_name END AS counterparty_name,
       CASE WHEN adapter_ok THEN status_reason END AS status_reason,
       CASE WHEN adapter_ok THEN initiated_at_v END AS initiated_at,
       CASE WHEN adapter_ok THEN completed_at_v END AS completed_at,
       NOT adapter_ok AS adapter_error
FROM adapted_feed_rows
WHERE source_squad = 'cards'
