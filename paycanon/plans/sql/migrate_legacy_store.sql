-- Rows written by the all-or-nothing migration; it fails when any upgraded row would
-- break the canonical contract (a required value missing, an enum outside its set,
-- a negative amount, a bag that is not a JSON object).
WITH u AS (
    SELECT *,
        CASE WHEN coalesce(counterparty_metadata, '') = '' THEN '{}' ELSE counterparty_metadata END AS cm,
        CASE WHEN coalesce(payment_method_details, '') = '' THEN '{}' ELSE payment_method_details END AS pm
    FROM legacy_events
), bad AS (
    SELECT count(*) AS n FROM u
    WHERE event_id IS NULL OR source_squad IS NULL OR source_event_id IS NULL OR correlation_id IS NULL
       OR idempotency_key IS NULL OR payment_type IS NULL OR event_type IS NULL OR amount IS NULL
       OR customer_id IS NULL OR counterparty_type IS NULL OR counterparty_id IS NULL OR status IS NULL
       OR initiated_at IS NULL OR event_timestamp IS NULL OR raw_payload IS NULL
       OR source_squad NOT IN ('cards', 'transfers', 'bill_payments')
       OR payment_type NOT IN ('card', 'transfer', 'bill_payment')
       OR counterparty_type NOT IN ('merchant', 'account', 'biller')
       OR status NOT IN ('initiated', 'pending', 'authorized', 'settled', 'failed', 'reversed', 'refunded')
       OR round_even(amount::DECIMAL(38, 6), 2) < 0
       OR coalesce(json_type(TRY_CAST(cm AS JSON)), '') <> 'OBJECT'
       OR coalesce(json_type(TRY_CAST(pm AS JSON)), '') <> 'OBJECT'
       OR coalesce(json_type(TRY_CAST(raw_payload AS JSON)), '') <> 'OBJECT'
)
SELECT CASE WHEN (SELECT n FROM bad) > 0 THEN error('migration refused: invalid upgraded rows')
            ELSE count(*) END::BIGINT AS migrated_rows
FROM legacy_events
