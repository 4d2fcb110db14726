-- uses: keyed_measures
SELECT * FROM keyed_measures
