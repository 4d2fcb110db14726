-- uses: keyed_measures
WITH filed AS (
    SELECT api_well_number, reporting_year, oil_produced_bbl AS oil
    FROM keyed_measures WHERE reporting_year BETWEEN 2001 AND 2024
), years AS (
    SELECT api_well_number, unnest(generate_series(min(reporting_year), max(reporting_year))) AS year
    FROM filed GROUP BY api_well_number
)
SELECT y.api_well_number, year AS reporting_year, a.reporting_year = year AS filed,
       if(a.reporting_year = year, a.oil, NULL) AS oil_produced_bbl,
       if(a.reporting_year = year, a.oil,
          a.oil + (b.oil - a.oil) * (year - a.reporting_year) / (b.reporting_year - a.reporting_year)) AS oil_filled_bbl,
       sum(if(a.reporting_year = year, a.oil, 0))
           OVER (PARTITION BY y.api_well_number ORDER BY year) AS cumulative_oil_bbl
FROM years y
ASOF JOIN filed a ON a.api_well_number = y.api_well_number AND a.reporting_year <= year
ASOF JOIN filed b ON b.api_well_number = y.api_well_number AND b.reporting_year >= year
