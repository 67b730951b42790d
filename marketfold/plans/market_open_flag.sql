WITH f AS (
    SELECT order_id, min(event_at) AS submitted_at FROM order_updates GROUP BY order_id
),
l AS (SELECT order_id, submitted_at, timezone('America/New_York', submitted_at) AS lt FROM f)
SELECT l.order_id, l.submitted_at,
       coalesce(strftime(l.lt, '%H:%M:%S') >= c.open_time || ':00' AND strftime(l.lt, '%H:%M:%S') < c.close_time || ':00', false) AS is_open
FROM l LEFT JOIN market_calendar c ON c.date = CAST(l.lt AS DATE)
