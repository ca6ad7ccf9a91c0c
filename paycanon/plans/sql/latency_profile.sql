-- The latency figures in long form.
WITH lat AS (
    SELECT (epoch_us(completed_at) - epoch_us(initiated_at)) / 1000000.0 AS l
    FROM canonical_events
    WHERE payment_type = 'card' AND event_type = 'card_capture'
      AND initiated_at IS NOT NULL AND completed_at IS NOT NULL
)
SELECT 'Min' AS metric, round(min(l), 2) AS seconds FROM lat
UNION ALL SELECT 'p50', round(quantile_cont(l, 0.5), 2) FROM lat
UNION ALL SELECT 'p95', round(quantile_cont(l, 0.95), 2) FROM lat
UNION ALL SELECT 'p99', round(quantile_cont(l, 0.99), 2) FROM lat
UNION ALL SELECT 'Max', round(max(l), 2) FROM lat
