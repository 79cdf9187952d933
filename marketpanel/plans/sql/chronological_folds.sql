-- uses: layers
, ts AS (
  SELECT f.ticker, f.date FROM gold_features f JOIN gold_labels l ON f.ticker = l.ticker AND f.date = l.date
  WHERE f.open IS NOT NULL AND f.high IS NOT NULL AND f.low IS NOT NULL AND f.close IS NOT NULL
    AND f.adj_close IS NOT NULL AND f.volume IS NOT NULL AND f.momentum_12m IS NOT NULL AND l.excess_return_12m IS NOT NULL
), pos AS (
  SELECT ticker, date, row_number() OVER (ORDER BY date, ticker) - 1 AS position, count(*) OVER () AS n FROM ts
)
SELECT ticker, date, CAST(position AS BIGINT) AS position,
       CAST(CASE WHEN position < n - 5 * (n // 6) THEN 0 ELSE 1 + (position - (n - 5 * (n // 6))) // (n // 6) END AS INTEGER) AS block
FROM pos
