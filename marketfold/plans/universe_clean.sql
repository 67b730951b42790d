WITH e AS (
    SELECT portfolio_id, upper(regexp_replace(tickr, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS tickr, added_at
    FROM universe_members
)
SELECT portfolio_id, tickr, CAST(count(*) AS INTEGER) AS n_entries, min(added_at) AS first_added_at,
       tickr IN (SELECT tickr FROM asset_list) AS in_assets,
       tickr IN (SELECT tickr FROM bar_feed) AS has_bars
FROM e WHERE length(tickr) > 0 GROUP BY portfolio_id, tickr
