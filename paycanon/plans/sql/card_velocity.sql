-- Card attempts with the number and value of the customer's attempts in the 24 hours up to each.
WITH a AS (
    SELECT customer_id, correlation_id, initiated_at, coalesce(max(amount_usd_minor), 0) AS v
    FROM canonical_events WHERE payment_type = 'card' GROUP BY 1, 2, 3
)
SELECT x.customer_id, x.correlation_id, x.initiated_at, count(*)::BIGINT AS attempts_24h, sum(y.v)::BIGINT AS usd_minor_24h
FROM a x JOIN a y ON x.customer_id = y.customer_id AND y.initiated_at <= x.initiated_at
    AND y.initiated_at > x.initiated_at - INTERVAL 24 HOUR
GROUP BY 1, 2, 3
