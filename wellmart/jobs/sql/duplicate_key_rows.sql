SELECT *, count(*) OVER (PARTITION BY api_well_number, reporting_year) AS key_rows
FROM annual_production QUALIFY key_rows > 1
