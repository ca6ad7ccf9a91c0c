-- Idempotency keys held by several events; identical copies compare all columns but
-- raw_payload, with the bags as parsed JSON.
WITH e AS (
    SELECT * EXCLUDE (raw_payload, counterparty_metadata, payment_method_details, event_date),
           json(counterparty_metadata) AS cm, json(payment_method_details) AS pm
    FROM canonical_events
), per_key AS (
    SELECT idempotency_key, min(source_squad) AS source_squad, count(*) AS copies FROM e GROUP BY 1
), distinct_rows AS (
    SELECT idempotency_key, count(*) AS d FROM (SELECT DISTINCT * FROM e) GROUP BY 1
)
SELECT k.idempotency_key, k.source_squad, k.copies::BIGINT AS copies, (k.copies - d.d)::BIGINT AS identical_copies
FROM per_key k JOIN distinct_rows d USING (idempotency_key)
WHERE k.copies > 1
