-- Card rows per stored decline code and status, with the decoded reason.
SELECT decline_code, status,
       CASE regexp_replace(regexp_replace(decline_code, '^[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')
            WHEN '51' THEN 'Insufficient funds' WHEN '05' THEN 'Do not honor' WHEN '14' THEN 'Invalid card' END AS reason,
       count(*)::BIGINT AS rows
FROM card_feed GROUP BY decline_code, status
