-- uses: oil_observations
SELECT level, api_well_number, horizon, last_year + horizon AS forecast_year, observations, slope,
       at_2000 + slope * (forecast_year - 2000) AS forecast_oil_bbl
FROM (SELECT level, api_well_number, unnest([1, 2, 3]) AS horizon, max(reporting_year) AS last_year,
             count(*) AS observations,
             if(count(*) > 1, regr_slope(oil_produced_bbl, reporting_year), NULL) AS slope,
             regr_intercept(oil_produced_bbl, reporting_year - 2000) AS at_2000
      FROM oil_observations GROUP BY level, api_well_number)
