-- uses: keyed_well_years
WITH marked AS (
    SELECT *, [company_name, well_status_code, well_type_code] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY api_well_number ORDER BY reporting_year) AS starts
    FROM keyed_well_years
), versions AS (
    SELECT api_well_number, version_no, min(reporting_year) AS valid_from_year, count(*) AS filed_years,
           company_name, well_status_code, well_type_code
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY api_well_number ORDER BY reporting_year)::INT AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT api_well_number, version_no, valid_from_year,
       lead(valid_from_year) OVER (PARTITION BY api_well_number ORDER BY version_no) AS valid_to_year,
       valid_to_year IS NULL AS is_current, filed_years, company_name, well_status_code, well_type_code
FROM versions
