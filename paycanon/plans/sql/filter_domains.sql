-- Date bounds and sorted distinct squads and statuses.
SELECT min(event_date) AS first_date, max(event_date) AS last_date,
       list_sort(list(DISTINCT source_squad)) AS squads,
       list_sort(list(DISTINCT status)) AS statuses
FROM canonical_events
