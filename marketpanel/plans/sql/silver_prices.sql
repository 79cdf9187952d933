-- uses: layers
SELECT * FROM silver
