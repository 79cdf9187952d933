-- uses: layers
, known_filings AS (
  SELECT g.ticker, g.date, f.* EXCLUDE (ticker)
  FROM gold_features g JOIN filings f ON f.ticker = g.ticker AND CAST(f.filed_at AT TIME ZONE 'UTC' AS DATE) <= g.date
  QUALIFY row_number() OVER (PARTITION BY g.ticker, g.date ORDER BY period_end DESC, filed_at DESC, filing_id DESC) = 1
), known_estimates AS (
  SELECT g.ticker, g.date, e.expected_growth
  FROM gold_features g JOIN analyst_estimates e
    ON e.ticker = g.ticker AND CAST(e.published_at AT TIME ZONE 'UTC' AS DATE) <= g.date
  QUALIFY row_number() OVER (PARTITION BY g.ticker, g.date ORDER BY published_at DESC, estimate_id DESC) = 1
), figures AS (
  SELECT ticker, date, period_end, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(net_income) THEN NULL ELSE net_income END AS net_income,
         CASE WHEN isnan(equity) THEN NULL ELSE equity END AS equity
  FROM known_filings
)
SELECT g.ticker, g.date, g.momentum_12m, f.period_end, f.revenue, f.net_income, f.equity,
       CASE WHEN f.equity > 0 THEN f.net_income / f.equity END AS return_on_equity,
       CASE WHEN isnan(e.expected_growth) THEN NULL ELSE e.expected_growth END AS expected_growth
FROM gold_features g LEFT JOIN figures f USING (ticker, date) LEFT JOIN known_estimates e USING (ticker, date)
