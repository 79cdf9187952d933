-- uses: layers
SELECT date, count(*) FILTER (WHERE ticker <> 'SPY') AS securities
FROM silver GROUP BY date
HAVING count(*) FILTER (WHERE ticker <> 'SPY') > 0 AND count(*) FILTER (WHERE ticker = 'SPY') = 0
