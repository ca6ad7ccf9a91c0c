-- Customers and settled USD volume by number of products used.
SELECT products_used, count(*)::BIGINT AS customers, coalesce(sum(usd), 0) / 100.0 AS volume_usd
FROM (
    SELECT customer_id, count(DISTINCT payment_type)::BIGINT AS products_used, sum(amount_usd_minor) AS usd
    FROM canonical_events WHERE status = 'settled' GROUP BY customer_id
) c
GROUP BY products_used
