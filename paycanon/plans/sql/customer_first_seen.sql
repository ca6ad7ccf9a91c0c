-- First and latest event of each customer and product, and the order of adoption.
WITH seen AS (
    SELECT customer_id, payment_type, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at, count(*) AS events
    FROM canonical_events GROUP BY customer_id, payment_type
)
SELECT s.customer_id, s.payment_type, first_at,
    min(e.event_id) FILTER (e.event_timestamp = first_at) AS first_event_id, last_at,
    min(e.event_id) FILTER (e.event_timestamp = last_at) AS last_event_id, any_value(events) AS events,
    1 + (SELECT count(*) FROM seen o WHERE o.customer_id = s.customer_id AND o.first_at < s.first_at) AS adoption_order
FROM seen s JOIN canonical_events e ON e.customer_id = s.customer_id AND e.payment_type = s.payment_type
GROUP BY s.customer_id, s.payment_type, first_at, last_at
