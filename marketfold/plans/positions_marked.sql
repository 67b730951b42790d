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
hold AS (
    SELECT account_id, tickr, CAST(trim(qty) AS BIGINT) AS qty,
           TRY_CAST(trim(market_value) AS DOUBLE) AS market_value, snapshot_at
    FROM (SELECT DISTINCT * FROM holdings)
),
px AS (
    SELECT p.account_id, p.tickr, arg_max(h.close, h.date) AS price
    FROM hold p JOIN h ON h.tickr = p.tickr AND h.date <= CAST(timezone('America/New_York', p.snapshot_at) AS DATE)
    GROUP BY p.account_id, p.tickr
)
SELECT p.account_id, p.tickr, p.qty, x.price, p.qty * x.price AS mark_value, p.market_value AS reported_value,
       p.qty * x.price - p.market_value AS difference
FROM hold p LEFT JOIN px x ON x.account_id = p.account_id AND x.tickr = p.tickr
