-- uses: layers
SELECT ticker, count(excess_return_12m) AS labelled,
       count(*) FILTER (WHERE excess_return_12m IS NOT NULL AND hit_2pct = 1) AS hits,
       CAST(count(*) FILTER (WHERE excess_return_12m IS NOT NULL AND hit_2pct = 1) AS DOUBLE)
         / nullif(count(excess_return_12m), 0) AS hit_rate,
       avg(excess_return_12m) AS mean_excess, stddev_samp(excess_return_12m) AS stddev_excess
FROM gold_labels GROUP BY ticker
