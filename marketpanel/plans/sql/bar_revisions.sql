-- uses: layers
SELECT ticker, date, count(*) AS deliveries,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       max(adj_close) - min(adj_close) AS adj_close_spread
FROM raw GROUP BY ticker, date HAVING count(DISTINCT (open, high, low, close, adj_close, volume)) >= 2
