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
plausible AS (
    SELECT h.tickr, h.date, h.close, CAST(row_number() OVER (PARTITION BY h.tickr ORDER BY h.date) AS DOUBLE) AS x
    FROM h ANTI JOIN suspect s ON s.tickr = h.tickr AND s.date = h.date
),
ends AS (
    SELECT month_end, lead(month_end) OVER (ORDER BY month_end) AS next_end
    FROM (SELECT max(date) AS month_end FROM market_calendar WHERE year(date) = 2024 GROUP BY month(date))
),
fit AS (
    SELECT e.month_end, e.next_end, w.size, p.tickr, p.close, count(*) AS n, regr_slope(ln(q.close), q.x) AS slope,
           CASE WHEN min(q.close) = max(q.close) THEN 0 ELSE regr_r2(ln(q.close), q.x) END AS r2
    FROM ends e JOIN plausible p ON p.date = e.month_end CROSS JOIN (SELECT unnest([10, 20, 60, 120, 250]) AS size) w
    JOIN plausible q ON q.tickr = p.tickr AND q.x <= p.x AND q.x > p.x - w.size
    GROUP BY ALL
),
scored AS (
    SELECT *, (exp(252 * slope) - 1) * 100 * r2 AS momentum FROM fit WHERE n >= size / 2
),
picks AS (
    SELECT *, row_number() OVER (PARTITION BY month_end, size ORDER BY momentum DESC, tickr) AS place
    FROM scored QUALIFY place <= 10
),
earned AS (
    SELECT month_end, size, list(tickr ORDER BY place) AS tickers,
           avg((SELECT arg_max(p.close, p.date) FROM plausible p WHERE p.tickr = picks.tickr AND p.date <= picks.next_end) / close - 1) AS next_return
    FROM picks GROUP BY ALL
),
past AS (
    SELECT *, avg(next_return) OVER (PARTITION BY size ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past_return
    FROM earned
)
SELECT month_end, CAST(size AS INTEGER) AS "window", tickers, next_return, past_return,
       past_return IS NOT NULL AND row_number() OVER (PARTITION BY month_end ORDER BY past_return DESC NULLS LAST, size) = 1 AS chosen
FROM past
