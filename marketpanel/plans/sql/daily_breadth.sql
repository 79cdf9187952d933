-- uses: layers
SELECT date, count(*) AS labelled, count(*) FILTER (WHERE hit_2pct = 1) AS hits,
       CAST(count(*) FILTER (WHERE hit_2pct = 1) AS DOUBLE) / count(*) AS hit_share,
       avg(excess_return_12m) AS mean_excess
FROM gold_labels WHERE excess_return_12m IS NOT NULL GROUP BY date
