-- Keys of every stored event with its discriminator.
SELECT source_squad, source_event_id,
       CASE source_squad WHEN 'cards' THEN event_type
            WHEN 'transfers' THEN upper(json_extract_string(raw_payload, '$.state'))
            ELSE lower(json_extract_string(raw_payload, '$.status')) END AS discriminator,
       correlation_id, idempotency_key, event_id
FROM canonical_events
