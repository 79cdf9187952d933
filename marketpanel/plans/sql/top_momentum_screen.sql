-- uses: layers
, known AS (SELECT * FROM gold_features WHERE momentum_12m IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY momentum_12m DESC, ticker) AS INTEGER) AS rank, date, ticker, momentum_12m
FROM known WHERE date = (SELECT max(date) FROM known)
ORDER BY momentum_12m DESC, ticker LIMIT 10
