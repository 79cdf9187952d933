-- uses: layers
, spy21 AS (
  SELECT date, CASE WHEN f = 0 THEN NULL ELSE lead(f, 21) OVER (ORDER BY date) / f END - 1 AS spy_fwd_ret
  FROM filled WHERE ticker = 'SPY'
), g21 AS (
  SELECT ticker, date,
         CASE WHEN f = 0 THEN NULL ELSE lead(f, 21) OVER (PARTITION BY ticker ORDER BY date) / f END - 1 AS stock_fwd_ret
  FROM filled WHERE ticker <> 'SPY'
)
SELECT g.date, g.ticker, g.stock_fwd_ret, s.spy_fwd_ret, g.stock_fwd_ret - s.spy_fwd_ret AS excess_return_12m,
       CAST(CASE WHEN g.stock_fwd_ret - s.spy_fwd_ret >= 0.02 THEN 1 ELSE 0 END AS BIGINT) AS hit_2pct
FROM g21 g LEFT JOIN spy21 s ON g.date = s.date
