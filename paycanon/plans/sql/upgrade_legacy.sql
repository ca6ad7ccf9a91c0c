-- Legacy v1 events as canonical v2 events: amount in hundredths, half to even on the
-- double's shortest decimal text; USD at rate 1.0; empty bags become {}.
WITH l AS (
    SELECT *, CAST(amount AS VARCHAR) AS amount_text FROM legacy_events
), parts AS (
    SELECT *, starts_with(amount_text, '-') AS neg,
           split_part(ltrim(amount_text, '-'), '.', 1) AS whole,
           CASE WHEN contains(amount_text, '.') THEN split_part(amount_text, '.', 2) ELSE '' END AS frac
    FROM l
), m AS (
    SELECT *, TRY_CAST(whole || substr(frac || '000', 1, 2) AS HUGEINT) AS cents,
           substr(frac || '000', 3, 1) AS third, regexp_matches(substr(frac, 4), '[1-9]') AS rest
    FROM parts
), r AS (
    SELECT *, CASE WHEN amount IS NOT NULL THEN
              ((cents + CASE WHEN third > '5' OR (third = '5' AND (rest OR cents % 2 = 1)) THEN 1 ELSE 0 END)
               * CASE WHEN neg THEN -1 ELSE 1 END)::BIGINT END AS amount_minor
    FROM m
)
SELECT event_id, 'v2' AS schema_version, source_squad, source_event_id, correlation_id, idempotency_key,
       payment_type, event_type, amount_minor, 'USD' AS currency, amount_minor AS amount_usd_minor,
       1.0::DOUBLE AS fx_rate, TIMESTAMP '2026-04-01 06:00:00' AS fx_timestamp, customer_id,
       counterparty_type, counterparty_id, counterparty_name,
       CASE WHEN coalesce(counterparty_metadata, '') = '' THEN '{}' ELSE counterparty_metadata END AS counterparty_metadata,
       status, status_reason,
       make_timestamp(epoch_us(initiated_at)) AS initiated_at,
       make_timestamp(epoch_us(completed_at)) AS completed_at,
       make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
       CASE WHEN coalesce(payment_method_details, '') = '' THEN '{}' ELSE payment_method_details END AS payment_method_details,
       raw_payload, TIMESTAMP '2026-04-01 06:00:00' AS ingested_at, '0.2.0' AS pipeline_version
FROM r
