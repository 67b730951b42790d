WITH days AS (
    SELECT CAST(d AS DATE) AS date FROM range(
        (SELECT CAST(date_trunc('year', min(date)) AS TIMESTAMP) FROM market_calendar),
        (SELECT CAST(max(date) AS TIMESTAMP) FROM market_calendar) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT d.date, c.date IS NOT NULL AS is_session, c.open_time, c.close_time
FROM days d LEFT JOIN market_calendar c USING (date)
