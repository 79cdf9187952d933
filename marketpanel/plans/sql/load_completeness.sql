-- uses: layers
, landed AS (
  SELECT load_id, 'primary' AS vendor, count(*) AS n FROM price_responses GROUP BY load_id
  UNION ALL SELECT load_id, 'secondary', count(*) FROM vendor_files GROUP BY load_id
)
SELECT r.load_id, r.vendor, r.kind, r.status, r.ticker_count AS requested, CAST(coalesce(l.n, 0) AS BIGINT) AS landed,
       CAST(r.ticker_count - coalesce(l.n, 0) AS BIGINT) AS missing
FROM load_runs r LEFT JOIN landed l ON r.load_id = l.load_id AND r.vendor = l.vendor
