-- uses: layers
, cols AS (
  SELECT 'open' AS column_name, open AS v FROM bronze UNION ALL SELECT 'high', high FROM bronze
  UNION ALL SELECT 'low', low FROM bronze UNION ALL SELECT 'close', close FROM bronze
  UNION ALL SELECT 'adj_close', adj_close FROM bronze
), b AS (
  SELECT column_name, avg(v) - 3 * stddev_samp(v) AS lower, avg(v) + 3 * stddev_samp(v) AS upper
  FROM cols GROUP BY column_name
)
SELECT c.column_name, coalesce(count(*) FILTER (WHERE c.v < b.lower), 0) AS clipped_low,
       coalesce(count(*) FILTER (WHERE c.v > b.upper), 0) AS clipped_high
FROM cols c JOIN b ON c.column_name = b.column_name GROUP BY c.column_name
