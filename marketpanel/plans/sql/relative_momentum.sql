-- uses: layers
, spy_mom AS (
  SELECT date, CASE WHEN lag(f, 252) OVER (ORDER BY date) = 0 THEN NULL
                    ELSE f / lag(f, 252) OVER (ORDER BY date) END - 1 AS spy_momentum_12m
  FROM filled WHERE ticker = 'SPY'
)
SELECT g.ticker, g.date, g.momentum_12m, s.spy_momentum_12m, g.momentum_12m - s.spy_momentum_12m AS relative_momentum
FROM gold_features g LEFT JOIN spy_mom s ON g.date = s.date
