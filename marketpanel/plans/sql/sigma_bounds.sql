-- uses: layers
, cols AS (
  SELECT 'open' AS column_name, open AS v FROM bronze UNION ALL SELECT 'high', high FROM bronze
  UNION ALL SELECT 'low', low FROM bronze UNION ALL SELECT 'close', close FROM bronze
  UNION ALL SELECT 'adj_close', adj_close FROM bronze
)
SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS stddev,
       avg(v) - 3 * stddev_samp(v) AS lower, avg(v) + 3 * stddev_samp(v) AS upper
FROM cols GROUP BY column_name
