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
ends AS (
    SELECT max(date) AS month_end FROM market_calendar WHERE year(date) = 2024 GROUP BY month(date)
)
SELECT * FROM (
    SELECT e.month_end,
           CAST(row_number() OVER (PARTITION BY e.month_end ORDER BY m.momentum DESC NULLS LAST, m.tickr ASC) AS INTEGER) AS rank,
           m.tickr, m.momentum
    FROM mom m JOIN ends e ON m.date = e.month_end
) WHERE rank <= 10
