-- Earlier quarantined rows per squad and error class, and the number of classes.
WITH c AS (
    SELECT squad, CASE WHEN starts_with(split_part(error, chr(10), 1), '1 validation error') THEN 'single contract violation'
                       ELSE substr(split_part(error, chr(10), 1), 1, 90) END AS error_class
    FROM quarantine_history
)
SELECT squad, error_class, count(*)::BIGINT AS rejected,
       (SELECT count(DISTINCT error_class) FROM c)::BIGINT AS distinct_classes
FROM c GROUP BY 1, 2
