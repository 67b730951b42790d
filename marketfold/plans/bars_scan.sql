WITH feed AS (
    SELECT *, CAST(timezone('America/New_York', t) AS DATE) AS d FROM bar_feed
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tickr, d ORDER BY fetched_at DESC) AS rn FROM feed
    ) WHERE rn = 1
),
h AS (
    SELECT d AS date, tickr, open, high, low, close, volume, fetched_at, request_id FROM cur
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
mem AS (
    SELECT DISTINCT portfolio_id,
           upper(regexp_replace(tickr, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS tickr
    FROM universe_members
),
members AS (SELECT * FROM mem WHERE length(tickr) > 0)
SELECT portfolio_id, date, tickr, open, high, low, close, volume FROM (
    SELECT m.portfolio_id, h.*, row_number() OVER (PARTITION BY m.portfolio_id, h.tickr ORDER BY h.date DESC) AS rn
    FROM members m JOIN portfolio_specs s USING (portfolio_id)
    JOIN h ON h.tickr = m.tickr AND h.date BETWEEN s.as_of - INTERVAL 30 DAY AND s.as_of
) WHERE rn <= 200
