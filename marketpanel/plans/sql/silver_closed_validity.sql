-- uses: layers
SELECT date, open, high, low, close, adj_close, volume, ticker, valid_from,
       lead(date) OVER (PARTITION BY ticker ORDER BY date) AS valid_to
FROM silver
