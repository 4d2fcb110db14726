-- uses: keyed_well_years
SELECT *, wells / sum(wells) OVER (PARTITION BY reporting_year, from_status) AS share
FROM (
    SELECT b.reporting_year, a.well_status_code AS from_status, b.well_status_code AS to_status,
           count(*) AS wells
    FROM keyed_well_years a JOIN keyed_well_years b
      ON b.api_well_number = a.api_well_number AND b.reporting_year = a.reporting_year::HUGEINT + 1
    GROUP BY ALL)
