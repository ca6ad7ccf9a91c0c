WITH payment AS (
  SELECT correlation_id,
         min(CASE WHEN event_type = 'card_auth' AND status = 'authorized' THEN initiated_at END) AS authorized_at,
         min(CASE WHEN event_type = 'card_capture' THEN completed_at END) AS captured_at
  FROM canonical_events WHERE source_squad = 'cards' GROUP BY correlation_id
)
SELECT correlation_id, authorized_at, authorized_at + INTERVAL 48 HOUR AS expires_at, captured_at,
       CASE WHEN captured_at IS NULL AND authorized_at + INTERVAL 48 HOUR > TIMESTAMPTZ '2026-04-01 06:00:00+00' THEN 'open'
            WHEN captured_at IS NULL THEN 'expired'
            WHEN captured_at - authorized_at > INTERVAL 48 HOUR THEN 'captured_late'
            ELSE 'captured' END AS outcome
FROM payment WHERE authorized_at IS NOT NULL
