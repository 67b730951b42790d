WITH mem AS (
    SELECT DISTINCT portfolio_id,
           upper(regexp_replace(tickr, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS tickr
    FROM universe_members
),
members AS (SELECT * FROM mem WHERE length(tickr) > 0)
SELECT m.portfolio_id, m.tickr, a.tickr IS NOT NULL AS known, coalesce(a.tradable, false) AS tradable
FROM members m LEFT JOIN asset_list a ON a.tickr = m.tickr
