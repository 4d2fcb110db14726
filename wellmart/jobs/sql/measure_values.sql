-- uses: merged_measures
UNPIVOT (SELECT COLUMNS('^months_|_produced_')::DOUBLE FROM merged_measures)
ON COLUMNS(*) INTO NAME column_name VALUE v
