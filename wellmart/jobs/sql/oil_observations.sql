SELECT if(grouping(api_well_number) = 0, 'well', 'total') AS level, api_well_number, reporting_year,
       sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl
FROM annual_production
WHERE api_well_number IS NOT NULL AND reporting_year BETWEEN 2001 AND 2024
GROUP BY GROUPING SETS ((api_well_number, reporting_year), (reporting_year))
