-- uses: keyed_well_years
WITH valid AS (
    SELECT * FROM keyed_well_years WHERE reporting_year BETWEEN 2001 AND 2024
), due AS (
    SELECT a.company_name, a.reporting_year + 1 AS due_year, a.oil_produced_bbl, a.well_status_code,
           b.reporting_year IS NULL AS missing,
           max(a.reporting_year) OVER (PARTITION BY a.api_well_number) AS last_year
    FROM valid a
    LEFT JOIN valid b ON b.api_well_number = a.api_well_number AND b.reporting_year = a.reporting_year + 1
)
SELECT company_name, due_year AS reporting_year, count(*) AS wells_due,
       count(*) FILTER (missing) AS wells_missing,
       count(*) FILTER (missing AND last_year > due_year) AS wells_back_later,
       sum(oil_produced_bbl) FILTER (missing) AS oil_at_stake_bbl
FROM due WHERE due_year <= 2024 AND coalesce(well_status_code, '') NOT IN ('PA', 'VP')
GROUP BY company_name, due_year HAVING wells_missing > 0
