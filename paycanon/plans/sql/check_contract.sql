-- Contract violations of the rows the feed mapping accepts, sorted codes.
WITH c AS (
    SELECT source_squad, source_event_id, list_filter([
        CASE WHEN source_event_id IS NULL THEN 'missing:source_event_id' END,
        CASE WHEN source_event_id IS NULL THEN 'missing:correlation_id' END,
        CASE WHEN source_event_id IS NULL OR discriminator IS NULL THEN 'missing:idempotency_key' END,
        CASE WHEN source_event_id IS NULL OR discriminator IS NULL THEN 'missing:event_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing:customer_id' END,
        CASE WHEN counterparty_id IS NULL THEN 'missing:counterparty_id' END,
        CASE WHEN amount_minor_v < 0 THEN 'range:amount_minor' END,
        CASE WHEN length(currency_v) <> 3 THEN 'length:currency' END
    ], lambda x: x IS NOT NULL) AS codes
    FROM adapted_feed_rows
    WHERE adapter_ok
)
SELECT source_squad, source_event_id, list_sort(codes) AS violations, len(codes) = 0 AS is_valid FROM c
