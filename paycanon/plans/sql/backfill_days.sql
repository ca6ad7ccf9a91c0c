-- The store by day and payment type; the first week of March was ingested a day later.
SELECT event_date, payment_type, count(*) AS events, sum(amount_minor) AS amount_minor,
    CASE WHEN event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
        THEN TIMESTAMP '2026-04-02 06:00:00' ELSE TIMESTAMP '2026-04-01 06:00:00' END AS ingested_at
FROM canonical_events GROUP BY event_date, payment_type
