-- Rows in, stored and quarantined per squad.
WITH f AS (
    SELECT 'cards' AS squad, count(*) AS input_rows FROM card_feed
    UNION ALL SELECT 'transfers', count(*) FROM transfer_feed
    UNION ALL SELECT 'bill_payments', count(*) FROM bill_feed
), v AS (SELECT source_squad AS squad, count(*) AS valid_rows FROM canonical_events GROUP BY 1)
SELECT f.squad, input_rows::BIGINT AS input_rows, coalesce(valid_rows, 0)::BIGINT AS valid_rows,
       (input_rows - coalesce(valid_rows, 0))::BIGINT AS quarantined_rows
FROM f LEFT JOIN v USING (squad)
WHERE input_rows > 0
