-- uses: layers
SELECT date, adj_close, f AS filled_adj_close,
       CASE WHEN f = 0 THEN NULL ELSE lead(f, 252) OVER (ORDER BY date) / f END - 1 AS spy_fwd_ret
FROM filled WHERE ticker = 'SPY'
