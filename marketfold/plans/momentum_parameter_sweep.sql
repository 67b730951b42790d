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
pos_10 AS (
    SELECT date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY tickr ORDER BY date) AS DOUBLE) AS x
    FROM h
),
fit_10 AS (
    SELECT date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM pos_10
    WINDOW w AS (PARTITION BY tickr ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
reg_10 AS (
    SELECT date, tickr, close, n,
           CASE WHEN n >= 5 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 5 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit_10
),
mom_10 AS (
    SELECT date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM reg_10
),
pos_20 AS (
    SELECT date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY tickr ORDER BY date) AS DOUBLE) AS x
    FROM h
),
fit_20 AS (
    SELECT date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM pos_20
    WINDOW w AS (PARTITION BY tickr ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
reg_20 AS (
    SELECT date, tickr, close, n,
           CASE WHEN n >= 10 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 10 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit_20
),
mom_20 AS (
    SELECT date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM reg_20
),
pos_60 AS (
    SELECT date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY tickr ORDER BY date) AS DOUBLE) AS x
    FROM h
),
fit_60 AS (
    SELECT date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM pos_60
    WINDOW w AS (PARTITION BY tickr ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
reg_60 AS (
    SELECT date, tickr, close, n,
           CASE WHEN n >= 30 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 30 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit_60
),
mom_60 AS (
    SELECT date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM reg_60
),
pos_120 AS (
    SELECT date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY tickr ORDER BY date) AS DOUBLE) AS x
    FROM h
),
fit_120 AS (
    SELECT date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM pos_120
    WINDOW w AS (PARTITION BY tickr ORDER BY date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
),
reg_120 AS (
    SELECT date, tickr, close, n,
           CASE WHEN n >= 60 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 60 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit_120
),
mom_120 AS (
    SELECT date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM reg_120
),
pos_250 AS (
    SELECT date, tickr, close, CASE WHEN close > 0 THEN ln(close) END AS y,
           CAST(row_number() OVER (PARTITION BY tickr ORDER BY date) AS DOUBLE) AS x
    FROM h
),
fit_250 AS (
    SELECT date, tickr, close, count(*) OVER w AS n, count(y) OVER w AS npos,
           covar_pop(y, x) OVER w AS cxy, var_pop(x) OVER w AS vx, var_pop(y) OVER w AS vy
    FROM pos_250
    WINDOW w AS (PARTITION BY tickr ORDER BY date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
),
reg_250 AS (
    SELECT date, tickr, close, n,
           CASE WHEN n >= 125 AND npos = n THEN cxy / vx END AS slope,
           CASE WHEN n >= 125 AND npos = n THEN CASE WHEN vy = 0 THEN 0.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit_250
),
mom_250 AS (
    SELECT date, tickr, close,
           CASE WHEN isfinite((exp(252 * slope) - 1) * 100 * r2) THEN (exp(252 * slope) - 1) * 100 * r2 END AS momentum
    FROM reg_250
),
cand AS (
    SELECT 10 AS "window", 5 AS min_periods, tickr, momentum FROM mom_10 WHERE date = (SELECT max(date) FROM h)
    UNION ALL
    SELECT 20 AS "window", 10 AS min_periods, tickr, momentum FROM mom_20 WHERE date = (SELECT max(date) FROM h)
    UNION ALL
    SELECT 60 AS "window", 30 AS min_periods, tickr, momentum FROM mom_60 WHERE date = (SELECT max(date) FROM h)
    UNION ALL
    SELECT 120 AS "window", 60 AS min_periods, tickr, momentum FROM mom_120 WHERE date = (SELECT max(date) FROM h)
    UNION ALL
    SELECT 250 AS "window", 125 AS min_periods, tickr, momentum FROM mom_250 WHERE date = (SELECT max(date) FROM h)
)
SELECT * FROM (
    SELECT CAST("window" AS INTEGER) AS "window", CAST(min_periods AS INTEGER) AS min_periods,
           CAST(row_number() OVER (PARTITION BY "window" ORDER BY momentum DESC NULLS LAST, tickr ASC) AS INTEGER) AS rank,
           tickr, momentum
    FROM cand
) WHERE rank <= 10
