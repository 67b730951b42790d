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
mem AS (
    SELECT DISTINCT portfolio_id,
           upper(regexp_replace(tickr, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS tickr
    FROM universe_members
),
members AS (SELECT * FROM mem WHERE length(tickr) > 0),
hold AS (
    SELECT account_id, tickr, CAST(trim(qty) AS BIGINT) AS qty,
           TRY_CAST(trim(market_value) AS DOUBLE) AS market_value, snapshot_at
    FROM (SELECT DISTINCT * FROM holdings)
),
req AS (
    SELECT m.portfolio_id, m.tickr, s.as_of, s.portfolio_value FROM members m JOIN portfolio_specs s USING (portfolio_id)
),
px AS (
    SELECT r.portfolio_id, r.tickr, r.portfolio_value, arg_max(h.close, h.date) AS c
    FROM req r JOIN h ON h.tickr = r.tickr AND h.date <= r.as_of
    GROUP BY r.portfolio_id, r.tickr, r.portfolio_value
),
pos_px AS (SELECT * FROM px WHERE c > 0),
tgt0 AS (
    SELECT portfolio_id, tickr, c,
           CAST(floor(CAST(portfolio_value AS DECIMAL(38, 6))
                      / (count(*) OVER (PARTITION BY portfolio_id) * CAST(c AS DECIMAL(38, 6)))) AS BIGINT) AS a
    FROM pos_px
),
tgt AS (SELECT * FROM tgt0 WHERE a > 0),
follow AS (
    SELECT account_id, portfolio_id FROM broker_accounts
    WHERE portfolio_id IS NOT NULL AND NOT trading_blocked
),
acct_t AS (SELECT f.account_id, t.tickr, t.a FROM follow f JOIN tgt t USING (portfolio_id)),
held AS (SELECT h.account_id, h.tickr, h.qty FROM hold h WHERE h.account_id IN (SELECT account_id FROM follow)),
diff AS (
    SELECT coalesce(x.account_id, y.account_id) AS account_id, coalesce(x.tickr, y.tickr) AS tickr,
           CASE WHEN y.a IS NOT NULL THEN y.a - coalesce(x.qty, 0)
                WHEN x.qty > 0 THEN -x.qty ELSE 0 END AS d
    FROM held x FULL OUTER JOIN acct_t y ON x.account_id = y.account_id AND x.tickr = y.tickr
),
orders AS (
    SELECT account_id, tickr, CASE WHEN d < 0 THEN 'sell' ELSE 'buy' END AS side, CAST(abs(d) AS BIGINT) AS qty
    FROM diff WHERE d <> 0
)
SELECT account_id, tickr, side, qty FROM orders WHERE side = 'buy'
