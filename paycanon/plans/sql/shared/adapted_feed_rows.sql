-- Every row of the three feeds with its parsed fields and whether the feed
-- mapping accepts it, written for DuckDB as an independent statement of the
-- mapping: money is rounded with digit arithmetic and Dubai is a fixed UTC+4
-- offset.
WITH
card_rows AS (
    SELECT
        'cards' AS source_squad, 'card' AS payment_type, 'merchant' AS counterparty_type,
        txn_id AS source_event_id,
        CASE WHEN upper(status) = 'APPROVED' AND coalesce(captured_ts, '') <> '' THEN 'card_capture'
             WHEN upper(status) = 'APPROVED' THEN 'card_auth'
             WHEN upper(status) = 'DECLINED' THEN 'card_auth'
             WHEN upper(status) = 'REVERSED' THEN 'card_reversal' END AS event_type,
        CASE WHEN upper(status) = 'APPROVED' AND coalesce(captured_ts, '') <> '' THEN 'settled'
             WHEN upper(status) = 'APPROVED' THEN 'authorized'
             WHEN upper(status) = 'DECLINED' THEN 'failed'
             WHEN upper(status) = 'REVERSED' THEN 'reversed' END AS status,
        auth_amount_usd AS amount_text, 'decimal' AS amount_style,
        coalesce(currency_code, '') AS currency,
        customer_ref AS customer_id,
        replace(lower(merchant_name), ' ', '_') AS counterparty_id,
        merchant_name AS counterparty_name,
        to_json({'mcc': mcc}) AS counterparty_metadata,
        CASE regexp_replace(regexp_replace(decline_code, '^[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')
             WHEN '51' THEN 'Insufficient funds' WHEN '05' THEN 'Do not honor' WHEN '14' THEN 'Invalid card' END AS status_reason,
        auth_ts AS start_text, 'iso' AS start_style,
        CASE WHEN coalesce(captured_ts, '') <> '' THEN captured_ts END AS end_text, 'iso' AS end_style, captured_ts AS end_raw,
        to_json({'card_last4': card_last4}) AS payment_method_details,
        to_json({'txn_id': txn_id, 'card_last4': card_last4, 'merchant_name': merchant_name, 'mcc': mcc,
                 'auth_amount_usd': auth_amount_usd, 'auth_ts': auth_ts, 'captured_ts': captured_ts,
                 'status': status, 'decline_code': decline_code, 'customer_ref': customer_ref,
                 'currency_code': currency_code, 'channel': channel}) AS raw_payload,
        merchant_name IS NOT NULL AS other_ok
    FROM card_feed
),
transfer_rows AS (
    SELECT
        'transfers', 'transfer', 'account',
        transfer_uuid,
        CASE upper(state) WHEN 'COMPLETED' THEN 'transfer_settled' WHEN 'PENDING' THEN 'transfer_initiated'
             WHEN 'FAILED' THEN 'transfer_failed' WHEN 'RETURNED' THEN 'transfer_returned' END,
        CASE upper(state) WHEN 'COMPLETED' THEN 'settled' WHEN 'PENDING' THEN 'pending'
             WHEN 'FAILED' THEN 'failed' WHEN 'RETURNED' THEN 'reversed' END,
        amount, 'money',
        NULL,
        customer_id, to_account, NULL, '{}', NULL,
        initiated_at, 'dubai',
        CASE WHEN coalesce(settled_at, '') <> '' THEN settled_at END, 'dubai', settled_at,
        to_json({'transfer_type': transfer_type, 'from_account': from_account, 'memo': memo}),
        to_json({'transfer_uuid': transfer_uuid, 'from_account': from_account, 'to_account': to_account,
                 'amount': amount, 'initiated_at': initiated_at, 'settled_at': settled_at,
                 'transfer_type': transfer_type, 'state': state, 'customer_id': customer_id, 'memo': memo}),
        TRUE
    FROM transfer_feed
),
bill_rows AS (
    SELECT
        'bill_payments', 'bill_payment', 'biller',
        id,
        CASE lower(status) WHEN 'paid' THEN 'bill_paid' WHEN 'scheduled' THEN 'bill_scheduled'
             WHEN 'failed' THEN 'bill_failed' END,
        CASE lower(status) WHEN 'paid' THEN 'settled' WHEN 'scheduled' THEN 'pending'
             WHEN 'failed' THEN 'failed' END,
        amount, 'decimal',
        coalesce(currency, ''),
        customer_id, biller_code, biller_name,
        to_json({'biller_category': biller_category}), NULL,
        scheduled_for, 'date',
        CASE WHEN coalesce(executed_at, '') <> '' THEN executed_at END, 'iso', executed_at,
        to_json({'funding_source': funding_source, 'account_at_biller_last4': account_at_biller_last4}),
        to_json({'id': id, 'biller_code': biller_code, 'biller_name': biller_name,
                 'biller_category': biller_category, 'amount': amount, 'currency': currency,
                 'scheduled_for': scheduled_for, 'executed_at': executed_at, 'status': status,
                 'customer_id': customer_id, 'account_at_biller_last4': account_at_biller_last4,
                 'funding_source': funding_source}),
        trim(coalesce(id, ''), E' \t\n\r') <> ''
    FROM bill_feed
),
all_rows AS (
    SELECT * FROM card_rows UNION ALL SELECT * FROM transfer_rows UNION ALL SELECT * FROM bill_rows
),
stripped AS (
    SELECT *,
        regexp_replace(regexp_replace(amount_text, '^[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS amt
    FROM all_rows
),
amount_parts AS (
    SELECT *,
        CASE WHEN amount_style = 'decimal' THEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?')
             ELSE regexp_full_match(amt, '[A-Z]{3}[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[0-9,]*[0-9][0-9,]*(\.[0-9]+)?') END AS amount_ok,
        CASE WHEN amount_style = 'decimal' THEN starts_with(amt, '-') ELSE FALSE END AS neg,
        CASE WHEN amount_style = 'decimal' THEN split_part(ltrim(amt, '+-'), '.', 1)
             ELSE replace(regexp_extract(amt, '([0-9,]*[0-9][0-9,]*)(\.[0-9]+)?$', 1), ',', '') END AS whole,
        CASE WHEN amount_style = 'decimal' THEN (CASE WHEN contains(amt, '.') THEN split_part(amt, '.', 2) ELSE '' END)
             ELSE ltrim(regexp_extract(amt, '(\.[0-9]+)$', 1), '.') END AS frac,
        CASE WHEN amount_style = 'money' THEN substr(amt, 1, 3) END AS money_currency
    FROM stripped
),
amounts AS (
    SELECT *,
        TRY_CAST(whole || substr(frac || '000', 1, 2) AS HUGEINT) AS cents,
        substr(frac || '000', 3, 1) AS third,
        regexp_matches(substr(frac, 4), '[1-9]') AS rest_nonzero
    FROM amount_parts
),
rounded AS (
    SELECT *,
        CASE WHEN amount_ok THEN
            (cents + CASE WHEN third > '5' OR (third = '5' AND (rest_nonzero OR cents % 2 = 1)) THEN 1 ELSE 0 END)
            * CASE WHEN neg THEN -1 ELSE 1 END END AS minor_wide
    FROM amounts
),
timed AS (
    SELECT *,
        CASE WHEN minor_wide BETWEEN -9223372036854775808 AND 9223372036854775807 THEN minor_wide::BIGINT END AS amount_minor_v,
        CASE start_style
            WHEN 'iso' THEN CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                 THEN make_timestamp(epoch_us(TRY_CAST(CASE WHEN regexp_matches(start_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN start_text ELSE start_text || 'Z' END AS TIMESTAMPTZ))) END
            WHEN 'dubai' THEN CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') - INTERVAL 4 HOUR END
            WHEN 'date' THEN CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(start_text AS DATE)::TIMESTAMP END
        END AS initiated_at_v,
        CASE end_style
            WHEN 'iso' THEN CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                 THEN make_timestamp(epoch_us(TRY_CAST(CASE WHEN regexp_matches(end_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN end_text ELSE end_text || 'Z' END AS TIMESTAMPTZ))) END
            WHEN 'dubai' THEN CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') - INTERVAL 4 HOUR END
        END AS completed_at_v
    FROM rounded
),
adapted AS (
    SELECT *,
        coalesce(money_currency, currency) AS currency_v,
        CASE source_squad WHEN 'cards' THEN event_type WHEN 'transfers' THEN upper(status_src) ELSE lower(status_src) END AS discriminator,
        event_type IS NOT NULL AND other_ok AND amount_minor_v IS NOT NULL AND initiated_at_v IS NOT NULL
            AND (end_text IS NULL OR completed_at_v IS NOT NULL) AS adapter_ok
    FROM (SELECT t.*, json_extract_string(raw_payload, CASE source_squad WHEN 'transfers' THEN '$.state' ELSE '$.status' END) AS status_src FROM timed t)
)
SELECT * FROM adapted
