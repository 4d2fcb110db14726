-- uses: measured=measure_values, histograms
SELECT * FROM histograms
