-- uses: kpi_non_productive_wells, keyed_measures
WITH spells AS (
    SELECT api_well_number, min(reporting_year) AS start_year, max(reporting_year) AS end_year,
           count(*) AS years
    FROM (SELECT *, reporting_year::HUGEINT
                    - row_number() OVER (PARTITION BY api_well_number ORDER BY reporting_year) AS run
          FROM kpi_non_productive_wells)
    GROUP BY api_well_number, run
)
SELECT s.*, CASE WHEN min(reporting_year) - 1 = end_year THEN 'resumed'
                 WHEN count(reporting_year) > 0 THEN 'gap' ELSE 'open' END AS ending
FROM spells s
LEFT JOIN keyed_measures m ON m.api_well_number = s.api_well_number AND reporting_year > end_year
GROUP BY s.api_well_number, start_year, end_year, years
