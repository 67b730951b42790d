WITH ev AS (SELECT DISTINCT * FROM order_updates),
cur_o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC) AS rn,
               min(event_at) OVER (PARTITION BY order_id) AS submitted_at,
               count(*) OVER (PARTITION BY order_id) AS n_events
        FROM ev
    ) WHERE rn = 1
)
SELECT CAST(timezone('America/New_York', event_at) AS DATE) AS trade_date, tickr, side, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(filled_qty) AS BIGINT) AS filled_shares, sum(filled_qty * filled_avg_price) AS notional,
       sum(filled_qty * filled_avg_price) / sum(filled_qty) AS avg_price
FROM cur_o WHERE filled_qty > 0 GROUP BY 1, 2, 3
