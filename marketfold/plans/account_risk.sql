WITH feed AS (
    SELECT *, CAST(timezone('America/New_York', t) AS DATE) AS d FROM bar_feed
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tickr, d ORDER BY fetched_at DESC) AS rn FROM feed
    ) WHERE rn = 1
),
h AS (
    SELECT d AS date, tickr, close FROM cur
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
plausible AS (
    SELECT tickr, date, close FROM compared
    WHERE r[1] IS NULL OR r[2] IS NULL
       OR NOT ((close >= 10 * r[1] AND close >= 10 * r[2]) OR (10 * close <= r[1] AND 10 * close <= r[2]))
),
grid AS (
    SELECT t.tickr, d.date, last_value(p.close IGNORE NULLS) OVER (PARTITION BY t.tickr ORDER BY d.date) AS price
    FROM (SELECT DISTINCT tickr FROM plausible) t CROSS JOIN (SELECT DISTINCT date FROM plausible) d
    LEFT JOIN plausible p ON p.tickr = t.tickr AND p.date = d.date
),
ret AS (
    SELECT tickr, date, coalesce(price / lag(price) OVER (PARTITION BY tickr ORDER BY date) - 1, 0) AS ret
    FROM grid QUALIFY row_number() OVER (PARTITION BY tickr ORDER BY date) > 1
),
last_price AS (SELECT tickr, arg_max(close, date) AS price FROM plausible GROUP BY tickr),
hold AS (
    SELECT DISTINCT account_id, tickr, CAST(trim(qty) AS BIGINT) AS qty FROM holdings WHERE CAST(trim(qty) AS BIGINT) <> 0
),
valued AS (SELECT h.*, l.price, h.qty * l.price AS value FROM hold h LEFT JOIN last_price l USING (tickr)),
per_account AS (
    SELECT account_id, count(*) AS n_positions, count(*) FILTER (price IS NULL) AS n_unpriced, coalesce(sum(value), 0) AS net_value
    FROM valued GROUP BY account_id
),
results AS (
    SELECT a.account_id, d.date, coalesce(sum(v.value * r.ret), 0) AS result
    FROM per_account a CROSS JOIN (SELECT DISTINCT date FROM ret) d
    LEFT JOIN valued v ON v.account_id = a.account_id AND v.price IS NOT NULL
    LEFT JOIN ret r ON r.tickr = v.tickr AND r.date = d.date
    GROUP BY a.account_id, d.date
),
ordered AS (
    SELECT account_id, result, row_number() OVER (PARTITION BY account_id ORDER BY result) AS place,
           count(*) OVER (PARTITION BY account_id) AS n
    FROM results
)
SELECT p.account_id, p.n_positions, p.n_unpriced, p.net_value,
       (SELECT sqrt(252) * stddev_samp(result) FROM ordered o WHERE o.account_id = p.account_id) AS volatility,
       (SELECT -min(result) FROM ordered o WHERE o.account_id = p.account_id AND o.place = ceil(o.n / 20)) AS var_95
FROM per_account p
