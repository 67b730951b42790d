WITH ev AS (SELECT DISTINCT * FROM order_updates),
cur_o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC) AS rn,
               min(event_at) OVER (PARTITION BY order_id) AS submitted_at,
               count(*) OVER (PARTITION BY order_id) AS n_events
        FROM ev
    ) WHERE rn = 1
)
SELECT order_id, client_order_id, account_id, tickr, side, order_type, time_in_force, qty, limit_price, stop_price,
       status, filled_qty, filled_avg_price, submitted_at, event_at AS updated_at, CAST(n_events AS INTEGER) AS n_events
FROM cur_o
