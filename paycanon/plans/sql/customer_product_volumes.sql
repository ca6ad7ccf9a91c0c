-- The top customers' USD volume per product, three rows per customer.
SELECT customer_id, products_used, payment_type, volume_usd
FROM (
    SELECT customer_id, count(DISTINCT payment_type)::BIGINT AS products_used,
           coalesce(sum(amount_usd_minor) FILTER (WHERE payment_type = 'card'), 0) / 100.0 AS card,
           coalesce(sum(amount_usd_minor) FILTER (WHERE payment_type = 'transfer'), 0) / 100.0 AS transfer,
           coalesce(sum(amount_usd_minor) FILTER (WHERE payment_type = 'bill_payment'), 0) / 100.0 AS bill_payment,
           sum(amount_usd_minor) AS total
    FROM canonical_events
    WHERE status = 'settled'
    GROUP BY customer_id
    ORDER BY total DESC NULLS LAST, customer_id
    LIMIT 20
) top
UNPIVOT (volume_usd FOR payment_type IN (card, transfer, bill_payment))
