-- Each payment's first and last event by (event_timestamp, event_type, event_id), ties by smallest status.
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY correlation_id ORDER BY event_timestamp, event_type, event_id, status,
                           customer_id) AS first_rank,
        row_number() OVER (PARTITION BY correlation_id ORDER BY event_timestamp DESC, event_type DESC,
                           event_id DESC, status, amount_minor DESC) AS last_rank
    FROM canonical_events
)
SELECT correlation_id,
       min(source_squad) AS source_squad,
       any_value(customer_id) FILTER (WHERE first_rank = 1) AS customer_id,
       count(*)::BIGINT AS events,
       any_value(status) FILTER (WHERE first_rank = 1) AS first_status,
       any_value(status) FILTER (WHERE last_rank = 1) AS last_status,
       min(event_timestamp) AS first_at, max(event_timestamp) AS last_at,
       any_value(amount_minor) FILTER (WHERE last_rank = 1) AS amount_minor,
       bool_or(status = 'settled') AS settled,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0 AS span_seconds
FROM ranked
GROUP BY correlation_id
