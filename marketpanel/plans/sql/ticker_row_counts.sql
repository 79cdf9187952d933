-- uses: layers
SELECT r.ticker, count(*) AS raw_rows,
       count(*) FILTER (WHERE coalesce(volume > 0, false) AND coalesce(close > 0, false) AND coalesce(open > 0, false)
                          AND coalesce(high > 0, false) AND coalesce(low > 0, false)) AS valid_rows,
       (SELECT count(*) FROM bronze b WHERE b.ticker = r.ticker) AS bronze_rows,
       count(*) FILTER (WHERE coalesce(volume > 0, false) AND coalesce(close > 0, false) AND coalesce(open > 0, false)
                          AND coalesce(high > 0, false) AND coalesce(low > 0, false))
         - (SELECT count(*) FROM bronze b WHERE b.ticker = r.ticker) AS duplicates_removed
FROM raw r GROUP BY r.ticker
