-- Events per UTC event date and squad.
SELECT CAST(event_timestamp AS DATE) AS event_date, source_squad, count(*)::BIGINT AS events
FROM canonical_events GROUP BY 1, 2
