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
final AS (
    SELECT date, tickr, CAST(row_number() OVER (PARTITION BY date ORDER BY momentum DESC NULLS LAST, tickr) AS INTEGER) AS final_rank FROM mom
),
runs AS (
    SELECT r.run_date, max(c.date) AS session
    FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-02', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS run_date) r
    JOIN market_calendar c ON c.date <= r.run_date GROUP BY r.run_date
),
known AS (
    SELECT * FROM (
        SELECT r.run_date, r.session, f.d AS date, f.tickr, f.open, f.high, f.low, f.close
        FROM runs r JOIN feed f ON f.d <= r.session AND CAST(timezone('America/New_York', f.fetched_at) AS DATE) <= r.run_date
        QUALIFY row_number() OVER (PARTITION BY r.run_date, f.tickr, f.d ORDER BY f.fetched_at DESC) = 1
    ) WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
known_pos AS (
    SELECT run_date, session, date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY run_date, session, tickr ORDER BY date) AS DOUBLE) AS x
    FROM known
),
known_fit AS (
    SELECT run_date, session, date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM known_pos
    WINDOW w AS (PARTITION BY run_date, session, tickr ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
known_reg AS (
    SELECT run_date, session, date, tickr, close, n,
           CASE WHEN n >= 10 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 10 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM known_fit
),
known_mom AS (
    SELECT run_date, session, date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM known_reg
),
picks AS (
    SELECT run_date, session, tickr, momentum,
           CAST(row_number() OVER (PARTITION BY run_date ORDER BY momentum DESC NULLS LAST, tickr) AS INTEGER) AS rank
    FROM known_mom WHERE date = session QUALIFY rank <= 10
)
SELECT p.run_date, p.session, p.rank, p.tickr, p.momentum, f.final_rank
FROM picks p LEFT JOIN final f ON f.date = p.session AND f.tickr = p.tickr
