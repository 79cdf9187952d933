-- uses: layers
SELECT u.exchange, u.currency, count(DISTINCT l.ticker) AS tickers, count(*) AS labelled,
       count(*) FILTER (WHERE l.hit_2pct = 1) AS hits,
       CAST(count(*) FILTER (WHERE l.hit_2pct = 1) AS DOUBLE) / count(*) AS hit_rate,
       avg(l.excess_return_12m) AS mean_excess
FROM gold_labels l LEFT JOIN universe u ON l.ticker = u.ticker
WHERE l.excess_return_12m IS NOT NULL GROUP BY u.exchange, u.currency
