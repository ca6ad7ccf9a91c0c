-- Settled card and bill spending of each customer per category.
WITH spent AS (
    SELECT customer_id, payment_type,
        CASE payment_type WHEN 'card' THEN counterparty_metadata->>'$.mcc' ELSE counterparty_metadata->>'$.biller_category' END AS category,
        count(*) AS events, coalesce(sum(amount_usd_minor), 0) AS minor
    FROM canonical_events WHERE status = 'settled' AND payment_type IN ('card', 'bill_payment')
    GROUP BY ALL
)
SELECT customer_id, payment_type, category, events, minor / 100 AS volume_usd,
    100 * minor / nullif(sum(minor) OVER (PARTITION BY customer_id), 0) AS share_pct
FROM spent
