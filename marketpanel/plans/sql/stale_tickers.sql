-- uses: layers
, last AS (SELECT ticker, max(date) AS last_date FROM bronze GROUP BY ticker),
spy_dates AS (SELECT date FROM bronze WHERE ticker = 'SPY'),
t AS (
  SELECT u.ticker, l.last_date, u.delisted_on,
         (SELECT count(*) FROM spy_dates s WHERE l.last_date IS NULL OR s.date > l.last_date) AS sessions_behind
  FROM universe u LEFT JOIN last l ON u.ticker = l.ticker
  WHERE u.active AND u.ticker <> 'SPY'
)
SELECT ticker, last_date, CAST(sessions_behind AS BIGINT) AS sessions_behind, delisted_on FROM t WHERE sessions_behind > 5
