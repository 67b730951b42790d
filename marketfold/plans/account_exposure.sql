WITH hold AS (
    SELECT account_id, tickr, CAST(trim(qty) AS BIGINT) AS qty,
           TRY_CAST(trim(market_value) AS DOUBLE) AS market_value, snapshot_at
    FROM (SELECT DISTINCT * FROM holdings)
)
SELECT a.account_id,
       CAST(count(h.tickr) FILTER (WHERE h.qty <> 0) AS INTEGER) AS n_positions,
       CAST(count(h.tickr) FILTER (WHERE h.market_value IS NULL) AS INTEGER) AS n_unvalued,
       coalesce(sum(h.market_value) FILTER (WHERE h.qty > 0), 0.0) AS long_value,
       coalesce(sum(h.market_value) FILTER (WHERE h.qty < 0), 0.0) AS short_value,
       a.cash, a.buying_power
FROM broker_accounts a LEFT JOIN hold h ON h.account_id = a.account_id
GROUP BY a.account_id, a.cash, a.buying_power
