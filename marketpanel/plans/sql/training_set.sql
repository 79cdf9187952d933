-- uses: layers
SELECT f.ticker, f.date, f.open, f.high, f.low, f.close, f.adj_close, f.volume, f.momentum_12m, l.excess_return_12m
FROM gold_features f JOIN gold_labels l ON f.ticker = l.ticker AND f.date = l.date
WHERE f.open IS NOT NULL AND f.high IS NOT NULL AND f.low IS NOT NULL AND f.close IS NOT NULL
  AND f.adj_close IS NOT NULL AND f.volume IS NOT NULL AND f.momentum_12m IS NOT NULL AND l.excess_return_12m IS NOT NULL
