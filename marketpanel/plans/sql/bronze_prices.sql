-- uses: layers
SELECT date, open, high, low, close, adj_close, volume, ticker FROM bronze
