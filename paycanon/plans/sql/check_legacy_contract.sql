-- v1 contract violations per legacy row, sorted codes.
WITH c AS (
    SELECT event_id, list_filter([
        CASE WHEN event_id IS NULL THEN 'missing:event_id' END,
        CASE WHEN schema_version IS NULL THEN 'missing:schema_version' END,
        CASE WHEN source_squad IS NULL THEN 'missing:source_squad' END,
        CASE WHEN source_event_id IS NULL THEN 'missing:source_event_id' END,
        CASE WHEN correlation_id IS NULL THEN 'missing:correlation_id' END,
        CASE WHEN idempotency_key IS NULL THEN 'missing:idempotency_key' END,
        CASE WHEN payment_type IS NULL THEN 'missing:payment_type' END,
        CASE WHEN event_type IS NULL THEN 'missing:event_type' END,
        CASE WHEN amount IS NULL THEN 'missing:amount' END,
        CASE WHEN customer_id IS NULL THEN 'missing:customer_id' END,
        CASE WHEN counterparty_type IS NULL THEN 'missing:counterparty_type' END,
        CASE WHEN counterparty_id IS NULL THEN 'missing:counterparty_id' END,
        CASE WHEN counterparty_metadata IS NULL THEN 'missing:counterparty_metadata' END,
        CASE WHEN status IS NULL THEN 'missing:status' END,
        CASE WHEN initiated_at IS NULL THEN 'missing:initiated_at' END,
        CASE WHEN event_timestamp IS NULL THEN 'missing:event_timestamp' END,
        CASE WHEN payment_method_details IS NULL THEN 'missing:payment_method_details' END,
        CASE WHEN raw_payload IS NULL THEN 'missing:raw_payload' END,
        CASE WHEN ingested_at IS NULL THEN 'missing:ingested_at' END,
        CASE WHEN pipeline_version IS NULL THEN 'missing:pipeline_version' END,
        CASE WHEN schema_version <> 'v1' THEN 'version' END,
        CASE WHEN source_squad NOT IN ('cards', 'transfers', 'bill_payments') THEN 'enum:source_squad' END,
        CASE WHEN payment_type NOT IN ('card', 'transfer', 'bill_payment') THEN 'enum:payment_type' END,
        CASE WHEN counterparty_type NOT IN ('merchant', 'account', 'biller') THEN 'enum:counterparty_type' END,
        CASE WHEN status NOT IN ('initiated', 'pending', 'authorized', 'settled', 'failed', 'reversed', 'refunded')
             THEN 'enum:status' END,
        CASE WHEN amount < 0 THEN 'range:amount' END,
        CASE WHEN counterparty_metadata IS NOT NULL AND coalesce(json_type(TRY_CAST(counterparty_metadata AS JSON)), '') <> 'OBJECT'
             THEN 'json:counterparty_metadata' END,
        CASE WHEN payment_method_details IS NOT NULL AND coalesce(json_type(TRY_CAST(payment_method_details AS JSON)), '') <> 'OBJECT'
             THEN 'json:payment_method_details' END,
        CASE WHEN raw_payload IS NOT NULL AND coalesce(json_type(TRY_CAST(raw_payload AS JSON)), '') <> 'OBJECT'
             THEN 'json:raw_payload' END
    ], lambda x: x IS NOT NULL) AS codes
    FROM legacy_events
)
SELECT event_id, list_sort(codes) AS violations, len(codes) = 0 AS is_valid FROM c
