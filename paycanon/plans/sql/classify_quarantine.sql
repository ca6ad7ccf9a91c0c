-- Error class and raw preview of each earlier quarantined row.
SELECT run_ts, squad,
       CASE WHEN starts_with(split_part(error, chr(10), 1), '1 validation error') THEN 'single contract violation'
            ELSE substr(split_part(error, chr(10), 1), 1, 90) END AS error_class,
       substr(raw, 1, 180) AS raw_preview
FROM quarantine_history
