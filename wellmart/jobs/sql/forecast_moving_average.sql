-- uses: oil_observations
SELECT *, (count(*) OVER recent)::INT AS observations, reporting_year + 1 AS forecast_year,
       avg(oil_produced_bbl) OVER recent AS forecast_oil_bbl
FROM oil_observations
WINDOW recent AS (PARTITION BY level, api_well_number ORDER BY reporting_year ROWS 2 PRECEDING)
