-- uses: measured=oil_change_values, histograms
SELECT * EXCLUDE (column_name) FROM histograms
