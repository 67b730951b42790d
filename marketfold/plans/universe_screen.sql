WITH mem AS (
    SELECT DISTINCT portfolio_id,
           upper(regexp_replace(tickr, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS tickr
    FROM universe_members
),
members AS (SELECT * FROM mem WHERE length(tickr) > 0)
SELECT m.portfolio_id, m.tickr, a.exchange
FROM members m JOIN asset_list a ON a.tickr = m.tickr JOIN portfolio_specs s ON s.portfolio_id = m.portfolio_id
WHERE a.status = 'active' AND a.tradable AND (s.exchanges IS NULL OR list_contains(s.exchanges, a.exchange))
