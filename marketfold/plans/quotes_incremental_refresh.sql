WITH feed AS (
    SELECT *, CAST(timezone('America/New_York', t) AS DATE) AS d,
           CAST(date_trunc('month', timezone('America/New_York', fetched_at)) AS DATE) AS month
    FROM bar_feed
),
runs AS (SELECT DISTINCT month FROM feed),
known AS (
    SELECT r.month, f.d AS date, f.tickr, f.open, f.high, f.low, f.close
    FROM runs r JOIN feed f ON f.month <= r.month
    QUALIFY row_number() OVER (PARTITION BY r.month, f.tickr, f.d ORDER BY f.fetched_at DESC) = 1
),
h AS (
    SELECT * FROM known WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
steps AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM runs),
compared AS (
    SELECT s.month, coalesce(a.date, b.date) AS date,
           b.date IS NULL AS added, a.date IS NULL AS removed,
           a.date IS NOT NULL AND b.date IS NOT NULL AND (a.open, a.high, a.low, a.close) <> (b.open, b.high, b.low, b.close) AS changed
    FROM steps s JOIN (SELECT month, date, tickr FROM h UNION SELECT s.month, h.date, h.tickr FROM h JOIN steps s ON s.before = h.month) k ON k.month = s.month
    LEFT JOIN h a ON a.month = s.month AND a.date = k.date AND a.tickr = k.tickr
    LEFT JOIN h b ON b.month = s.before AND b.date = k.date AND b.tickr = k.tickr
)
SELECT r.month,
       (SELECT count(*) FROM (SELECT DISTINCT tickr, t, fetched_at FROM feed f WHERE f.month = r.month)) AS n_deliveries,
       (SELECT count(*) FROM compared c WHERE c.month = r.month AND c.added) AS n_added,
       (SELECT count(*) FROM compared c WHERE c.month = r.month AND c.changed) AS n_changed,
       (SELECT count(*) FROM compared c WHERE c.month = r.month AND c.removed) AS n_removed,
       (SELECT count(DISTINCT date) FROM compared c WHERE c.month = r.month AND (c.added OR c.changed OR c.removed)) AS n_sessions,
       (SELECT count(*) FROM h WHERE h.month = r.month) AS n_rows
FROM runs r
