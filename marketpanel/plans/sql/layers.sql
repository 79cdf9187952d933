-- Shared layer definitions (raw, bronze, silver, gold) of the price panel, as
-- DuckDB common table expressions over the landed tables. Query files that
-- start with "-- uses: layers" are appended to this list.
raw AS (
  SELECT b.date,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
         CAST(CASE WHEN isnan(b.volume) THEN NULL ELSE round_even(b.volume, 0) END AS BIGINT) AS volume,
         r.ticker
  FROM (SELECT ticker, unnest(bars) AS b FROM price_responses
        WHERE ticker IN (SELECT ticker FROM universe WHERE active)) r
  WHERE b.date >= DATE '2013-01-01' AND b.date < DATE '2024-10-31'
),
valid AS (
  SELECT * FROM raw
  WHERE coalesce(volume > 0, false) AND coalesce(close > 0, false) AND coalesce(open > 0, false)
    AND coalesce(high > 0, false) AND coalesce(low > 0, false)
),
bronze AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticker, date
    ORDER BY volume DESC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST,
             low ASC NULLS LAST, adj_close ASC NULLS LAST) = 1
),
bounds AS (
  SELECT avg(open) AS m_open, stddev_samp(open) AS s_open,
         avg(high) AS m_high, stddev_samp(high) AS s_high,
         avg(low) AS m_low, stddev_samp(low) AS s_low,
         avg(close) AS m_close, stddev_samp(close) AS s_close,
         avg(adj_close) AS m_adj, stddev_samp(adj_close) AS s_adj
  FROM bronze
),
silver AS (
  SELECT b.date,
    CASE WHEN b.open > m_open + 3 * s_open THEN m_open + 3 * s_open
         WHEN b.open < m_open - 3 * s_open THEN m_open - 3 * s_open ELSE b.open END AS open,
    CASE WHEN b.high > m_high + 3 * s_high THEN m_high + 3 * s_high
         WHEN b.high < m_high - 3 * s_high THEN m_high - 3 * s_high ELSE b.high END AS high,
    CASE WHEN b.low > m_low + 3 * s_low THEN m_low + 3 * s_low
         WHEN b.low < m_low - 3 * s_low THEN m_low - 3 * s_low ELSE b.low END AS low,
    CASE WHEN b.close > m_close + 3 * s_close THEN m_close + 3 * s_close
         WHEN b.close < m_close - 3 * s_close THEN m_close - 3 * s_close ELSE b.close END AS close,
    CASE WHEN b.adj_close > m_adj + 3 * s_adj THEN m_adj + 3 * s_adj
         WHEN b.adj_close < m_adj - 3 * s_adj THEN m_adj - 3 * s_adj ELSE b.adj_close END AS adj_close,
    b.volume, b.ticker, b.date AS valid_from, CAST(NULL AS DATE) AS valid_to
  FROM bronze b, bounds
),
filled AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM silver
),
spy AS (
  SELECT date,
         CASE WHEN f = 0 THEN NULL ELSE lead(f, 252) OVER (ORDER BY date) / f END - 1 AS spy_fwd_ret
  FROM filled WHERE ticker = 'SPY'
),
gold AS (
  SELECT s.ticker, s.date, s.open, s.high, s.low, s.close, s.adj_close, s.volume,
         CASE WHEN lag(f, 252) OVER w = 0 THEN NULL ELSE f / lag(f, 252) OVER w END - 1 AS momentum_12m,
         CASE WHEN f = 0 THEN NULL ELSE lead(f, 252) OVER w / f END - 1 AS stock_fwd_ret
  FROM filled s WHERE ticker <> 'SPY'
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
gold_features AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, momentum_12m FROM gold
),
gold_labels AS (
  SELECT g.date, g.ticker, g.stock_fwd_ret, spy.spy_fwd_ret,
         g.stock_fwd_ret - spy.spy_fwd_ret AS excess_return_12m,
         CAST(CASE WHEN g.stock_fwd_ret - spy.spy_fwd_ret >= 0.02 THEN 1 ELSE 0 END AS BIGINT) AS hit_2pct
  FROM gold g LEFT JOIN spy ON g.date = spy.date
)
