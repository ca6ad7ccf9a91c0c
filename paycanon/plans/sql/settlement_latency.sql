-- Capture latency distribution in seconds with continuous percentiles.
SELECT count(*)::BIGINT AS captured_events,
       round(min(l), 2) AS min_seconds,
       round(quantile_cont(l, 0.5), 2) AS p50_seconds,
       round(quantile_cont(l, 0.95), 2) AS p95_seconds,
       round(quantile_cont(l, 0.99), 2) AS p99_seconds,
       round(max(l), 2) AS max_seconds
FROM (
    SELECT (epoch_us(completed_at) - epoch_us(initiated_at)) / 1000000.0 AS l
    FROM canonical_events
    WHERE payment_type = 'card' AND event_type = 'card_capture'
      AND initiated_at IS NOT NULL AND completed_at IS NOT NULL
) c
