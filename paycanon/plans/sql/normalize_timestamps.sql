-- Each feed row's start and end times as stored and as UTC.
SELECT source_squad, source_event_id AS source_id, start_text, initiated_at_v AS start_utc,
       end_raw AS end_text, completed_at_v AS end_utc
FROM adapted_feed_rows
