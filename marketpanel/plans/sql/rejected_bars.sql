-- uses: layers
, reasons AS (
  SELECT ticker, CASE WHEN volume IS NULL OR volume <= 0 THEN 'volume' WHEN close IS NULL OR close <= 0 THEN 'close'
                      WHEN open IS NULL OR open <= 0 THEN 'open' WHEN high IS NULL OR high <= 0 THEN 'high'
                      WHEN low IS NULL OR low <= 0 THEN 'low' END AS reason
  FROM raw
)
SELECT ticker, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY ticker, reason
