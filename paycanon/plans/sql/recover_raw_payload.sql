-- Card feed fields read back from stored raw payloads.
SELECT json_extract_string(raw_payload, '$.txn_id') AS txn_id,
       json_extract_string(raw_payload, '$.card_last4') AS card_last4,
       json_extract_string(raw_payload, '$.merchant_name') AS merchant_name,
       json_extract_string(raw_payload, '$.mcc') AS mcc,
       json_extract_string(raw_payload, '$.auth_amount_usd') AS auth_amount_usd,
       json_extract_string(raw_payload, '$.auth_ts') AS auth_ts,
       json_extract_string(raw_payload, '$.captured_ts') AS captured_ts,
       json_extract_string(raw_payload, '$.status') AS status,
       json_extract_string(raw_payload, '$.decline_code') AS decline_code,
       json_extract_string(raw_payload, '$.customer_ref') AS customer_ref,
       json_extract_string(raw_payload, '$.currency_code') AS currency_code,
       json_extract_string(raw_payload, '$.channel') AS channel
FROM canonical_events
WHERE source_squad = 'cards'
