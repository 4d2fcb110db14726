-- uses: oil_observations
SELECT level, api_well_number, horizon, last_year + horizon AS forecast_year, forecast_oil_bbl
FROM (SELECT level, api_well_number, unnest([1, 2, 3]) AS horizon, max(reporting_year) AS last_year,
             arg_max(oil_produced_bbl, reporting_year) AS forecast_oil_bbl
      FROM oil_observations GROUP BY level, api_well_number)
