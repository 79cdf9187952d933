-- uses: layers
, fund_bars AS (
  SELECT r.ticker, b.date, CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
         round_even(b.volume, 0) AS volume, b.close, b.open, b.high, b.low
  FROM (SELECT ticker, unnest(bars) AS b FROM fund_responses) r
  WHERE b.date >= DATE '2013-01-01' AND b.date < DATE '2024-10-31'
    AND b.volume > 0 AND round_even(b.volume, 0) > 0 AND b.close > 0 AND b.open > 0 AND b.high > 0 AND b.low > 0
    AND NOT isnan(b.volume) AND NOT isnan(b.close) AND NOT isnan(b.open) AND NOT isnan(b.high) AND NOT isnan(b.low)
  QUALIFY row_number() OVER (PARTITION BY r.ticker, b.date
    ORDER BY round_even(b.volume, 0) DESC, b.close, b.open, b.high, b.low,
             CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END ASC NULLS LAST) = 1
), fund_filled AS (
  SELECT ticker, date, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM fund_bars
), funds AS (
  SELECT ticker AS fund_ticker, date,
         CASE WHEN f = 0 THEN NULL ELSE lead(f, 252) OVER (PARTITION BY ticker ORDER BY date) / f END - 1 AS fund_fwd_ret
  FROM fund_filled
)
SELECT g.date, g.ticker, m.sector, m.fund_ticker, g.stock_fwd_ret, f.fund_fwd_ret,
       g.stock_fwd_ret - f.fund_fwd_ret AS sector_alpha
FROM gold_labels g LEFT JOIN sector_members m ON m.ticker = g.ticker
LEFT JOIN funds f ON f.fund_ticker = m.fund_ticker AND f.date = g.date
