-- Weekly settled transfers per corridor; AED equivalent summed in ten-thousandths, rounded half up.
SELECT week_start, destination, transfer_count, volume_usd,
       ((aed_10k + 50) // 100) / 100.0 AS volume_aed_equiv
FROM (
    SELECT date_trunc('week', event_timestamp) AS week_start,
           CASE upper(substr(counterparty_id, 1, 2))
               WHEN 'AE' THEN 'UAE (domestic)' WHEN 'IN' THEN 'India' WHEN 'PH' THEN 'Philippines'
               WHEN 'PK' THEN 'Pakistan' WHEN 'BD' THEN 'Bangladesh' WHEN 'EG' THEN 'Egypt'
               ELSE 'Other' END AS destination,
           count(*)::BIGINT AS transfer_count,
           sum(amount_usd_minor) / 100.0 AS volume_usd,
           sum(CASE WHEN currency = 'AED' THEN amount_minor::HUGEINT * 100
                    ELSE amount_usd_minor::HUGEINT * 367 END) AS aed_10k
    FROM canonical_events
    WHERE payment_type = 'transfer' AND status = 'settled'
    GROUP BY 1, 2
) w
ORDER BY week_start DESC, volume_usd DESC NULLS LAST, destination
