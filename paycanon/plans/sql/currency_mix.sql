SELECT source_squad, currency, count(*)::BIGINT AS events FROM canonical_events GROUP BY 1, 2
