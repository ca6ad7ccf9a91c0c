-- Per stored currency: events, amount, rate and USD truncated per event.
SELECT e.currency, count(*)::BIGINT AS events, sum(amount_minor)::BIGINT AS amount_minor,
       any_value(r.rate) AS rate, sum(trunc(amount_minor * r.rate))::BIGINT AS usd_minor
FROM canonical_events e LEFT JOIN fx_rates r ON e.currency = r.currency
GROUP BY e.currency
