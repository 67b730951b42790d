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
positive AS (
    SELECT tickr, date, close,
           lag(close, 1) OVER w AS b1, lag(close, 2) OVER w AS b2,
           lead(close, 1) OVER w AS a1, lead(close, 2) OVER w AS a2
    FROM h WHERE close > 0 WINDOW w AS (PARTITION BY tickr ORDER BY date)
),
compared AS (
    SELECT tickr, date, close,
           CASE WHEN b1 IS NULL THEN [a1, a2] WHEN a1 IS NULL THEN [b1, b2] ELSE [b1, a1] END AS r
    FROM positive
),
suspect AS (
    SELECT tickr, date, close, 'not_positive' AS reason FROM h WHERE close <= 0
    UNION ALL
    SELECT tickr, date, close, 'spike' FROM compared
    WHERE r[1] IS NOT NULL AND r[2] IS NOT NULL
      AND ((close >= 10 * r[1] AND close >= 10 * r[2]) OR (10 * close <= r[1] AND 10 * close <= r[2]))
),
ahead AS (
    SELECT date, tickr, close, momentum, lead(date, 20) OVER w AS later, lead(close, 20) OVER w AS later_close
    FROM mom WINDOW w AS (PARTITION BY tickr ORDER BY date)
),
left_over AS (
    SELECT a.date, a.tickr, a.momentum, a.later_close / a.close - 1 AS ret FROM ahead a
    WHERE a.momentum IS NOT NULL AND a.later IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM suspect s WHERE s.tickr = a.tickr AND s.date IN (a.date, a.later))
),
placed AS (
    SELECT date, ret, row_number() OVER (PARTITION BY date ORDER BY momentum, tickr) AS i, count(*) OVER (PARTITION BY date) AS n
    FROM left_over
)
SELECT date, CAST((10 * i + n - 1) // n AS INTEGER) AS decile, count(*) AS n_tickers, avg(ret) AS mean_return, median(ret) AS median_return
FROM placed GROUP BY ALL
