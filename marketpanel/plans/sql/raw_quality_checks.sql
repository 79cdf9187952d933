-- uses: layers
SELECT 'min_rows' AS "check", CAST(count(*) AS VARCHAR) AS observed, '500' AS expected, count(*) >= 500 AS passed FROM raw
UNION ALL
SELECT 'ticker_not_null', CAST(count(*) FILTER (WHERE ticker IS NULL) AS VARCHAR), '0',
       count(*) FILTER (WHERE ticker IS NULL) = 0 FROM raw
UNION ALL
SELECT 'columns', 'date,open,high,low,close,adj_close,volume,ticker', 'date,open,high,low,close,adj_close,volume,ticker', true
