WITH ev AS (SELECT DISTINCT * FROM order_updates),
x AS (
    SELECT CAST(timezone('America/New_York', received_at) AS DATE) AS arrival_date,
           epoch_us(received_at) - epoch_us(event_at) AS lag_us,
           event_at < (SELECT max(e2.event_at) FROM ev e2
                       WHERE e2.order_id = ev.order_id AND e2.received_at < ev.received_at) AS ooo
    FROM ev
)
SELECT arrival_date, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS n_late,
       CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE ooo) AS BIGINT) AS n_out_of_order
FROM x GROUP BY arrival_date
