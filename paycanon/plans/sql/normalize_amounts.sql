-- Card and bill text amounts in exact hundredths, half to even (digit arithmetic).
WITH a AS (
    SELECT 'cards' AS source_squad, auth_amount_usd AS raw_amount FROM card_feed
    UNION ALL SELECT 'bill_payments', amount FROM bill_feed
), s AS (
    SELECT *, regexp_replace(regexp_replace(raw_amount, '^[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS t
    FROM a
), p AS (
    SELECT *, regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AS ok, starts_with(t, '-') AS neg,
           split_part(ltrim(t, '+-'), '.', 1) AS whole,
           CASE WHEN contains(t, '.') THEN split_part(t, '.', 2) ELSE '' END AS frac
    FROM s
), c AS (
    SELECT *, TRY_CAST(whole || substr(frac || '000', 1, 2) AS HUGEINT) AS cents,
           substr(frac || '000', 3, 1) AS third, regexp_matches(substr(frac, 4), '[1-9]') AS rest
    FROM p
), m AS (
    SELECT *, CASE WHEN ok THEN (cents + CASE WHEN third > '5' OR (third = '5' AND (rest OR cents % 2 = 1)) THEN 1 ELSE 0 END)
                                * CASE WHEN neg THEN -1 ELSE 1 END END AS wide
    FROM c
)
SELECT source_squad, raw_amount,
       CASE WHEN wide BETWEEN -9223372036854775808 AND 9223372036854775807 THEN wide::BIGINT END AS amount_minor
FROM m
