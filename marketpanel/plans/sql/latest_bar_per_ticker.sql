-- uses: layers
SELECT ticker, date, open, high, low, close, adj_close, volume FROM bronze
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
