-- uses: layers
SELECT b.date,
       CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
       CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
       CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
       CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
       CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
       CAST(CASE WHEN isnan(b.volume) THEN NULL ELSE round_even(b.volume, 0) END AS BIGINT) AS volume,
       r.ticker, r.response_id
FROM (SELECT ticker, response_id, unnest(bars) AS b FROM price_responses
      WHERE ticker IN (SELECT ticker FROM universe WHERE active)) r
WHERE b.date >= DATE '2013-01-01' AND b.date < DATE '2024-10-31'
