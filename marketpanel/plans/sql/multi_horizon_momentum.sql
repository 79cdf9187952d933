-- uses: layers
SELECT ticker, date,
       CASE WHEN lag(f, 21) OVER w = 0 THEN NULL ELSE f / lag(f, 21) OVER w END - 1 AS mom_21,
       CASE WHEN lag(f, 63) OVER w = 0 THEN NULL ELSE f / lag(f, 63) OVER w END - 1 AS mom_63,
       CASE WHEN lag(f, 126) OVER w = 0 THEN NULL ELSE f / lag(f, 126) OVER w END - 1 AS mom_126,
       CASE WHEN lag(f, 252) OVER w = 0 THEN NULL ELSE f / lag(f, 252) OVER w END - 1 AS mom_252
FROM filled WHERE ticker <> 'SPY' WINDOW w AS (PARTITION BY ticker ORDER BY date)
