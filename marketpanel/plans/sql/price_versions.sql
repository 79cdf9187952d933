WITH bars AS (
  SELECT r.ticker, r.response_id, r.received_at, b.date,
         CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
         CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
         CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
         CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
         CASE WHEN isnan(b.adj_close) THEN NULL ELSE b.adj_close END AS adj_close,
         CAST(CASE WHEN isnan(b.volume) THEN NULL ELSE round_even(b.volume, 0) END AS BIGINT) AS volume
  FROM (SELECT ticker, response_id, received_at, unnest(bars) AS b FROM price_responses
        WHERE ticker IN (SELECT ticker FROM universe WHERE active)) r
  WHERE b.date >= DATE '2013-01-01' AND b.date < DATE '2024-10-31'
), delivered AS (
  SELECT * FROM bars WHERE volume > 0 AND close > 0 AND open > 0 AND high > 0 AND low > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, date, response_id
    ORDER BY volume DESC, close, open, high, low, adj_close NULLS LAST) = 1
), marked AS (
  SELECT *, CASE WHEN lag(close) OVER w IS NOT NULL AND lag(open) OVER w = open AND lag(high) OVER w = high
                  AND lag(low) OVER w = low AND lag(close) OVER w = close AND lag(volume) OVER w = volume
                  AND lag(adj_close) OVER w IS NOT DISTINCT FROM adj_close THEN 0 ELSE 1 END AS changed
  FROM delivered WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at, response_id)
), numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY ticker, date ORDER BY received_at, response_id) AS BIGINT) AS version
  FROM marked
), versions AS (
  SELECT ticker, date, version, min(open) AS open, min(high) AS high, min(low) AS low, min(close) AS close,
         min(adj_close) AS adj_close, min(volume) AS volume, min(received_at) AS known_from, count(*) AS deliveries
  FROM numbered GROUP BY ticker, date, version
)
SELECT ticker, date, version, open, high, low, close, adj_close, volume, CAST(known_from AS TIMESTAMP) AS known_from,
       CAST(lead(known_from) OVER (PARTITION BY ticker, date ORDER BY version) AS TIMESTAMP) AS known_to, deliveries
FROM versions
