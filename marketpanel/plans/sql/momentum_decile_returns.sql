-- uses: layers
, pairs AS (
  SELECT f.ticker, f.date, f.momentum_12m, l.excess_return_12m, l.hit_2pct
  FROM gold_features f JOIN gold_labels l ON f.ticker = l.ticker AND f.date = l.date
  WHERE f.momentum_12m IS NOT NULL AND l.excess_return_12m IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY momentum_12m, ticker) AS r,
         count(*) OVER (PARTITION BY date) AS n
  FROM pairs
)
SELECT CAST(1 + floor(10 * (r - 1) / n) AS INTEGER) AS decile, count(*) AS rows,
       avg(excess_return_12m) AS mean_excess, avg(CAST(hit_2pct AS DOUBLE)) AS hit_rate
FROM ranked GROUP BY 1
