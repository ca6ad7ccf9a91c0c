-- Transfer money text split into currency and hundredths.
WITH s AS (
    SELECT transfer_uuid, amount AS raw_amount,
           regexp_replace(regexp_replace(amount, '^[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS t
    FROM transfer_feed
), p AS (
    SELECT *, coalesce(regexp_full_match(t, '[A-Z]{3}[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[0-9,]*[0-9][0-9,]*(\.[0-9]+)?'), FALSE) AS ok,
           replace(regexp_extract(t, '([0-9,]*[0-9][0-9,]*)(\.[0-9]+)?$', 1), ',', '') AS whole,
           ltrim(regexp_extract(t, '(\.[0-9]+)$', 1), '.') AS frac
    FROM s
), c AS (
    SELECT *, TRY_CAST(whole || substr(frac || '000', 1, 2) AS HUGEINT) AS cents,
           substr(frac || '000', 3, 1) AS third, regexp_matches(substr(frac, 4), '[1-9]') AS rest
    FROM p
)
SELECT transfer_uuid, raw_amount, CASE WHEN ok THEN substr(t, 1, 3) END AS currency,
       CASE WHEN ok THEN (cents + CASE WHEN third > '5' OR (third = '5' AND (rest OR cents % 2 = 1)) THEN 1 ELSE 0 END)::BIGINT END AS amount_minor,
       ok
FROM c
