-- uses: layers
, st AS (
  SELECT *,
    avg(open) OVER t AS mo, stddev_samp(open) OVER t AS so, avg(high) OVER t AS mh, stddev_samp(high) OVER t AS sh,
    avg(low) OVER t AS ml, stddev_samp(low) OVER t AS sl, avg(close) OVER t AS mc, stddev_samp(close) OVER t AS sc,
    avg(adj_close) OVER t AS ma, stddev_samp(adj_close) OVER t AS sa
  FROM bronze WINDOW t AS (PARTITION BY ticker)
)
SELECT date,
  CASE WHEN open > mo + 3 * so THEN mo + 3 * so WHEN open < mo - 3 * so THEN mo - 3 * so ELSE open END AS open,
  CASE WHEN high > mh + 3 * sh THEN mh + 3 * sh WHEN high < mh - 3 * sh THEN mh - 3 * sh ELSE high END AS high,
  CASE WHEN low > ml + 3 * sl THEN ml + 3 * sl WHEN low < ml - 3 * sl THEN ml - 3 * sl ELSE low END AS low,
  CASE WHEN close > mc + 3 * sc THEN mc + 3 * sc WHEN close < mc - 3 * sc THEN mc - 3 * sc ELSE close END AS close,
  CASE WHEN adj_close > ma + 3 * sa THEN ma + 3 * sa WHEN adj_close < ma - 3 * sa THEN ma - 3 * sa ELSE adj_close END AS adj_close,
  volume, ticker, date AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM st
