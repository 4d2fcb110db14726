-- uses: merge_well_years
SELECT column_name, null_rows, null_rows / nullif((SELECT count(*) FROM merge_well_years), 0) AS null_ratio,
       row_number() OVER (ORDER BY null_rows DESC, column_name)::INT AS place
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM merge_well_years)
      ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
