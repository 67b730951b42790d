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
pos AS (
    SELECT date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY tickr ORDER BY date) AS DOUBLE) AS x
    FROM h
),
fit AS (
    SELECT date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM pos
    WINDOW w AS (PARTITION BY tickr ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
reg AS (
    SELECT date, tickr, close, n,
           CASE WHEN n >= 10 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 10 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit
),
mom AS (
    SELECT date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM reg
),
mem AS (
    SELECT DISTINCT portfolio_id,
           upper(regexp_replace(tickr, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS tickr
    FROM universe_members
),
members AS (SELECT * FROM mem WHERE length(tickr) > 0),
req AS (
    SELECT m.portfolio_id, m.tickr, s.as_of, s.ptf_size, s.portfolio_value
    FROM members m JOIN portfolio_specs s USING (portfolio_id)
),
dp AS (
    SELECT r.portfolio_id, max(h.date) AS dp
    FROM req r JOIN h ON h.tickr = r.tickr AND h.date <= r.as_of
    GROUP BY r.portfolio_id
),
elig AS (
    SELECT r.portfolio_id, r.tickr, dp.dp AS date, mom.close, mom.momentum, r.ptf_size, r.portfolio_value
    FROM req r JOIN dp USING (portfolio_id) JOIN mom ON mom.tickr = r.tickr AND mom.date = dp.dp
),
sel AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY momentum DESC NULLS LAST, tickr ASC) AS rank
        FROM elig
    ) WHERE rank <= ptf_size
),
rw AS (
    SELECT portfolio_id, tickr, pow(2.0, -rank) / sum(pow(2.0, -rank)) OVER (PARTITION BY portfolio_id) AS raw_weight
    FROM sel
)
SELECT portfolio_id, tickr, raw_weight,
       CASE WHEN abs(raw_weight) < 1e-4 THEN 0.0 ELSE round_even(raw_weight, 5) END AS weight
FROM rw
