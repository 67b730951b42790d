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
members AS (SELECT * FROM mem WHERE length(tickr) > 0),
req AS (
    SELECT m.portfolio_id, m.tickr, s.as_of FROM members m JOIN portfolio_specs s USING (portfolio_id)
),
dp AS (
    SELECT r.portfolio_id, max(h.date) AS dp FROM req r JOIN h ON h.tickr = r.tickr AND h.date <= r.as_of
    GROUP BY r.portfolio_id
),
cnt AS (
    SELECT m.portfolio_id, count(*) AS n_members,
           count(*) FILTER (WHERE m.tickr NOT IN (SELECT tickr FROM asset_list)) AS n_unknown
    FROM members m GROUP BY m.portfolio_id
),
el AS (
    SELECT m.portfolio_id, count(*) AS n_eligible FROM members m JOIN dp USING (portfolio_id)
    JOIN h ON h.tickr = m.tickr AND h.date = dp.dp GROUP BY m.portfolio_id
)
SELECT s.portfolio_id, s.as_of, s.ptf_size, CAST(coalesce(c.n_members, 0) AS INTEGER) AS n_members,
       CAST(coalesce(c.n_unknown, 0) AS INTEGER) AS n_unknown, dp.dp AS rebalance_date,
       CAST(coalesce(e.n_eligible, 0) AS INTEGER) AS n_eligible, coalesce(e.n_eligible, 0) >= s.ptf_size AS ready
FROM portfolio_specs s LEFT JOIN cnt c USING (portfolio_id) LEFT JOIN dp USING (portfolio_id)
LEFT JOIN el e USING (portfolio_id)
