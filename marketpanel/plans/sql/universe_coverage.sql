-- uses: layers
, delivered AS (SELECT ticker, sum(len(bars)) AS n FROM price_responses GROUP BY ticker),
clean AS (SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date FROM bronze GROUP BY ticker)
SELECT u.ticker, u.active, CAST(coalesce(d.n, 0) AS BIGINT) AS delivered_bars, CAST(coalesce(c.n, 0) AS BIGINT) AS bronze_rows,
       c.first_date, c.last_date
FROM universe u LEFT JOIN delivered d ON u.ticker = d.ticker LEFT JOIN clean c ON u.ticker = c.ticker
