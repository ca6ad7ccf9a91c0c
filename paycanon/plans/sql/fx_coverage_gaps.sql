-- Events without a USD amount per squad and currency, with the total.
SELECT source_squad, currency, count(*)::BIGINT AS events, (sum(count(*)) OVER ())::BIGINT AS total_unrated
FROM canonical_events WHERE amount_usd_minor IS NULL GROUP BY 1, 2
