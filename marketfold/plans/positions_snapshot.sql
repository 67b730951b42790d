WITH hold AS (
    SELECT account_id, tickr, CAST(trim(qty) AS BIGINT) AS qty,
           TRY_CAST(trim(market_value) AS DOUBLE) AS market_value, snapshot_at
    FROM (SELECT DISTINCT * FROM holdings)
)
SELECT account_id, tickr, qty, market_value, snapshot_at FROM hold
