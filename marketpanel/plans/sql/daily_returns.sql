-- uses: layers
SELECT ticker, date,
       CASE WHEN lag(f) OVER w = 0 THEN NULL ELSE f / lag(f) OVER w END - 1 AS ret_1d
FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date)
