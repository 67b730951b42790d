WITH ev AS (SELECT DISTINCT * FROM order_updates),
cur_o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC) AS rn,
               min(event_at) OVER (PARTITION BY order_id) AS submitted_at,
               count(*) OVER (PARTITION BY order_id) AS n_events
        FROM ev
    ) WHERE rn = 1
)
SELECT account_id, tickr, CAST(count(*) AS INTEGER) AS n_open,
       CAST(coalesce(sum(qty - filled_qty) FILTER (WHERE side = 'buy'), 0) AS BIGINT) AS open_buy_qty,
       CAST(coalesce(sum(qty - filled_qty) FILTER (WHERE side = 'sell'), 0) AS BIGINT) AS open_sell_qty
FROM cur_o WHERE status IN ('pending_new', 'new', 'accepted', 'partially_filled') GROUP BY account_id, tickr
