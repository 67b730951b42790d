WITH seen AS (
    SELECT DISTINCT tickr, CAST(timezone('America/New_York', t) AS DATE) AS date FROM bar_feed
),
span AS (SELECT tickr, min(date) AS first, max(date) AS last FROM seen GROUP BY tickr)
SELECT s.tickr, c.date FROM span s JOIN market_calendar c ON c.date BETWEEN s.first AND s.last
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.tickr = s.tickr AND x.date = c.date)
