-- uses: cleaned_export
SELECT *, count(*) OVER (PARTITION BY api_well_number, reporting_year) AS key_rows
FROM cleaned_export QUALIFY key_rows > 1
