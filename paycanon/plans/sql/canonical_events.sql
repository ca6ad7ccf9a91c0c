-- Canonical events of the three feeds: accepted feed rows with their keys, FX
-- conversion and contract check; the event id is encoded bit by bit.
-- Ingest time 2026-04-01T06:00:00Z.
WITH
keyed AS (
    SELECT *,
        substr(sha256(source_event_id), 1, 16) AS correlation_id,
        substr(sha256(source_event_id || '|' || discriminator), 1, 16) AS idempotency_key
    FROM adapted_feed_rows
    WHERE adapter_ok
),
bits AS (
    SELECT *,
        '00' || list_aggregate(list_transform(string_split(substr(sha256(idempotency_key), 1, 32), ''),
            lambda c: lpad(bin(('0x' || c)::INTEGER), 4, '0')), 'string_agg', '') AS id_bits
    FROM keyed
),
converted AS (
    SELECT b.*,
        list_aggregate(list_transform(range(26), lambda i: substr('0123456789ABCDEFGHJKMNPQRSTVWXYZ',
            1 + 16 * substr(id_bits, i * 5 + 1, 1)::INTEGER + 8 * substr(id_bits, i * 5 + 2, 1)::INTEGER
              + 4 * substr(id_bits, i * 5 + 3, 1)::INTEGER + 2 * substr(id_bits, i * 5 + 4, 1)::INTEGER
              + substr(id_bits, i * 5 + 5, 1)::INTEGER, 1)), 'string_agg', '') AS event_id,
        trunc(b.amount_minor_v * r.rate)::BIGINT AS amount_usd_minor,
        r.rate::DOUBLE AS fx_rate,
        CASE WHEN r.rate IS NOT NULL THEN TIMESTAMP '2026-04-01 06:00:00' END AS fx_timestamp
    FROM bits b LEFT JOIN fx_rates r ON b.currency_v = r.currency
)
SELECT
    event_id, 'v2' AS schema_version, source_squad, source_event_id, correlation_id, idempotency_key,
    payment_type, event_type, amount_minor_v AS amount_minor, currency_v AS currency, amount_usd_minor,
    fx_rate, fx_timestamp, customer_id, counterparty_type, counterparty_id, counterparty_name,
    counterparty_metadata, status, status_reason, initiated_at_v AS initiated_at,
    completed_at_v AS completed_at, coalesce(completed_at_v, initiated_at_v) AS event_timestamp,
    payment_method_details, raw_payload, TIMESTAMP '2026-04-01 06:00:00' AS ingested_at,
    '0.2.0' AS pipeline_version, CAST(coalesce(completed_at_v, initiated_at_v) AS DATE) AS event_date
FROM converted
WHERE source_event_id IS NOT NULL AND customer_id IS NOT NULL AND counterparty_id IS NOT NULL
  AND amount_minor_v >= 0 AND length(currency_v) = 3
