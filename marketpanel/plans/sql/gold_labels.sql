-- uses: layers
SELECT * FROM gold_labels
