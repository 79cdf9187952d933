-- uses: layers
SELECT 'raw' AS stage, count(*) AS rows FROM raw
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold_features', count(*) FROM gold_features
UNION ALL SELECT 'gold_labels', count(*) FROM gold_labels
