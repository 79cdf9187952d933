-- uses: layers
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE adj_close IS NULL) AS missing,
       count(*) FILTER (WHERE adj_close IS NULL AND f IS NOT NULL) AS filled,
       count(*) FILTER (WHERE adj_close IS NULL AND f IS NULL) AS leading_missing
FROM filled WHERE ticker <> 'SPY' GROUP BY ticker
