WITH feed AS (
    SELECT DISTINCT tickr, CAST(timezone('America/New_York', t) AS DATE) AS date, fetched_at, open, high, low, close, volume
    FROM bar_feed
),
g AS (
    SELECT tickr, date, count(*) AS n_deliveries,
           count(DISTINCT (open, high, low, close, volume)) AS n_versions,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM feed GROUP BY tickr, date
)
SELECT g.tickr, g.date, CAST(g.n_deliveries AS INTEGER) AS n_deliveries, g.first_fetched_at, g.last_fetched_at,
       f1.close AS first_close, f2.close AS last_close, f1.close IS DISTINCT FROM f2.close AS close_changed
FROM g
JOIN feed f1 ON f1.tickr = g.tickr AND f1.date = g.date AND f1.fetched_at = g.first_fetched_at
JOIN feed f2 ON f2.tickr = g.tickr AND f2.date = g.date AND f2.fetched_at = g.last_fetched_at
WHERE g.n_versions > 1
