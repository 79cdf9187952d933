-- uses: layers
SELECT * FROM gold_features
