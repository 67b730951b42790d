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
good AS (SELECT tickr, date, close FROM h ANTI JOIN suspect USING (tickr, date)),
ev AS (SELECT DISTINCT * FROM order_updates),
cur_o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC) AS rn,
               min(event_at) OVER (PARTITION BY order_id) AS submitted_at,
               count(*) OVER (PARTITION BY order_id) AS n_events
        FROM ev
    ) WHERE rn = 1
),
filled AS (
    SELECT *, CAST(timezone('America/New_York', submitted_at) AS DATE) AS day FROM cur_o WHERE filled_qty > 0
),
priced AS (
    SELECT f.*, g.close AS p, g.close IS NOT NULL AND f.filled_avg_price IS NOT NULL AS ok
    FROM filled f ASOF LEFT JOIN good g ON f.tickr = g.tickr AND f.day > g.date
),
sums AS (
    SELECT account_id, order_type, count(*) AS n_orders, count(*) FILTER (NOT ok) AS n_unpriced,
           coalesce(sum(filled_qty * p) FILTER (ok), 0) AS decision_value,
           coalesce(sum(filled_qty * CASE WHEN side = 'buy' THEN filled_avg_price - p ELSE p - filled_avg_price END) FILTER (ok), 0) AS cost
    FROM priced GROUP BY account_id, order_type
)
SELECT *, CASE WHEN decision_value > 0 THEN 10000 * cost / decision_value END AS cost_bps FROM sums
