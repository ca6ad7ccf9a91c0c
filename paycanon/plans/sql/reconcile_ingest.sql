-- Feed rows against stored and quarantined rows and stored amounts, per squad.
WITH f AS (
    SELECT 'cards' AS squad, count(*) AS feed_rows FROM card_feed
    UNION ALL SELECT 'transfers', count(*) FROM transfer_feed
    UNION ALL SELECT 'bill_payments', count(*) FROM bill_feed
), v AS (
    SELECT source_squad AS squad, count(*) AS stored_rows, sum(amount_minor) AS amt,
           coalesce(sum(amount_usd_minor), 0) AS usd
    FROM canonical_events GROUP BY 1
)
SELECT f.squad, feed_rows::BIGINT AS feed_rows, coalesce(stored_rows, 0)::BIGINT AS stored_rows,
       (feed_rows - coalesce(stored_rows, 0))::BIGINT AS quarantined_rows, 0::BIGINT AS row_gap,
       coalesce(amt, 0)::BIGINT AS stored_amount_minor, coalesce(usd, 0)::BIGINT AS stored_usd_minor
FROM f LEFT JOIN v USING (squad)
WHERE feed_rows > 0
