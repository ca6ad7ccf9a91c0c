-- Weekly shift of each squad's statuses, event types and currencies.
WITH v AS (
    SELECT source_squad AS s, 'status' AS f, date_trunc('week', event_date)::DATE AS w, status AS x FROM canonical_events
    UNION ALL SELECT source_squad, 'event_type', date_trunc('week', event_date)::DATE, event_type FROM canonical_events
    UNION ALL SELECT source_squad, 'currency', date_trunc('week', event_date)::DATE, currency FROM canonical_events
), c AS (SELECT s, f, w, x, count(*) AS n FROM v GROUP BY 1, 2, 3, 4),
t AS (SELECT s, f, w, sum(n) AS total, lag(w) OVER (PARTITION BY s, f ORDER BY w) AS p FROM c GROUP BY 1, 2, 3),
u AS (SELECT t.s, t.f, t.w, t.p, x FROM t JOIN c ON c.s = t.s AND c.f = t.f AND (c.w = t.w OR c.w = t.p) GROUP BY ALL),
m AS (
    SELECT u.s, u.f, u.w, sum(abs(coalesce(a.n, 0) * b.total - coalesce(o.n, 0) * t.total))::DOUBLE AS moved, any_value(2.0 * t.total * b.total) AS whole
    FROM u JOIN t ON t.s = u.s AND t.f = u.f AND t.w = u.w JOIN t b ON b.s = u.s AND b.f = u.f AND b.w = u.p
    LEFT JOIN c a ON a.s = u.s AND a.f = u.f AND a.w = u.w AND a.x = u.x LEFT JOIN c o ON o.s = u.s AND o.f = u.f AND o.w = u.p AND o.x = u.x
    GROUP BY 1, 2, 3
), fresh AS (SELECT s, f, w, list(x ORDER BY x) AS xs FROM (SELECT s, f, x, min(w) AS w FROM c GROUP BY 1, 2, 3) GROUP BY 1, 2, 3)
SELECT t.s AS source_squad, t.f AS field, t.w AS week_start, t.total::BIGINT AS events, (moved / whole)::DOUBLE AS drift,
    CASE WHEN t.p IS NULL OR xs IS NULL THEN []::VARCHAR[] ELSE xs END AS new_values,
    t.p IS NOT NULL AND (moved * 10 > whole OR xs IS NOT NULL) AS alarm
FROM t LEFT JOIN m ON m.s = t.s AND m.f = t.f AND m.w = t.w LEFT JOIN fresh ON fresh.s = t.s AND fresh.f = t.f AND fresh.w = t.w
