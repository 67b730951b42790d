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
plausible AS (SELECT h.tickr, h.date, h.close FROM h ANTI JOIN suspect s ON s.tickr = h.tickr AND s.date = h.date),
ends AS (
    SELECT max(date) AS month_end, timezone('America/New_York', CAST(max(date) + 1 AS TIMESTAMP)) AS at
    FROM market_calendar WHERE year(date) = 2024 GROUP BY month(date)
),
event AS (
    SELECT DISTINCT order_id, account_id, tickr, CASE side WHEN 'buy' THEN 1 ELSE -1 END AS sign, filled_qty, event_at,
           CASE WHEN filled_qty > 0 THEN filled_qty * filled_avg_price ELSE 0 END AS amount
    FROM order_updates WHERE filled_qty = 0 OR filled_avg_price IS NOT NULL
),
hold AS (SELECT DISTINCT account_id, tickr, CAST(trim(qty) AS BIGINT) AS qty, snapshot_at FROM holdings),
snap AS (SELECT account_id, max(snapshot_at) AS snap FROM hold GROUP BY account_id),
instant AS (
    SELECT a.account_id, e.month_end, e.at, coalesce(s.snap, TIMESTAMPTZ '9999-01-01') AS snap
    FROM broker_accounts a CROSS JOIN ends e LEFT JOIN snap s USING (account_id)
),
state AS (
    SELECT i.account_id, i.month_end, e.order_id, e.tickr, e.sign,
           coalesce(arg_max(e.filled_qty, e.event_at) FILTER (e.event_at <= i.at), 0) AS qty_then,
           coalesce(arg_max(e.filled_qty, e.event_at) FILTER (e.event_at <= i.snap), 0) AS qty_snap,
           coalesce(arg_max(e.amount, e.event_at) FILTER (e.event_at <= i.at), 0) AS amount_then,
           arg_max(e.amount, e.event_at) AS amount_now
    FROM instant i JOIN event e USING (account_id)
    GROUP BY ALL
),
flow AS (SELECT account_id, month_end, sum(sign * (amount_now - amount_then)) AS later FROM state GROUP BY ALL),
shares AS (
    SELECT account_id, month_end, tickr, sum(n) AS n FROM (
        SELECT account_id, month_end, tickr, sign * (qty_then - qty_snap) AS n FROM state
        UNION ALL SELECT h.account_id, e.month_end, h.tickr, h.qty FROM hold h CROSS JOIN ends e
    ) GROUP BY ALL HAVING sum(n) <> 0
),
px AS (
    SELECT s.tickr, s.month_end, arg_max(p.close, p.date) AS price
    FROM (SELECT DISTINCT tickr, month_end FROM shares) s JOIN plausible p ON p.tickr = s.tickr AND p.date <= s.month_end
    GROUP BY ALL
),
valued AS (
    SELECT s.account_id, s.month_end, coalesce(sum(s.n * p.price), 0) AS v, count(*) FILTER (p.price IS NULL) AS missing
    FROM shares s LEFT JOIN px p USING (tickr, month_end) GROUP BY ALL
)
SELECT a.account_id, e.month_end, a.cash + coalesce(f.later, 0) AS cash, coalesce(v.v, 0) AS holdings_value,
       a.cash + coalesce(f.later, 0) + coalesce(v.v, 0) AS value, coalesce(v.missing, 0) AS n_unpriced
FROM broker_accounts a CROSS JOIN ends e
LEFT JOIN flow f ON f.account_id = a.account_id AND f.month_end = e.month_end
LEFT JOIN valued v ON v.account_id = a.account_id AND v.month_end = e.month_end
