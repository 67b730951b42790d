WITH g AS (
    SELECT tickr, CAST(timezone('America/New_York', t) AS DATE) AS date, min(fetched_at) AS first_fetched_at
    FROM bar_feed GROUP BY 1, 2
)
SELECT tickr, date, first_fetched_at,
       CAST(CAST(timezone('America/New_York', first_fetched_at) AS DATE) - date AS INTEGER) AS lag_days
FROM g WHERE CAST(timezone('America/New_York', first_fetched_at) AS DATE) - date >= 1
