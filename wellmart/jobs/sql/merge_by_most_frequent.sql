-- uses: keyed_measures, filed_attributes
WITH winners AS (
    SELECT api_well_number, reporting_year, attribute, stated
    FROM filed_attributes
    GROUP BY api_well_number, reporting_year, attribute, stated
    QUALIFY row_number() OVER (
        PARTITION BY api_well_number, reporting_year, attribute
        ORDER BY count(*) DESC, max(months_in_production) DESC NULLS LAST, stated) = 1
), elected AS (
    SELECT api_well_number, reporting_year, map(list(attribute), list(stated)) AS won
    FROM winners GROUP BY ALL
)
SELECT m.* EXCLUDE (records_aggregated)
           REPLACE (greatest(months_in_production, 0) AS months_in_production),
       won['well_status_code'] AS well_status_code, won['well_type_code'] AS well_type_code,
       won['company_name'] AS company_name, won['county'] AS county, won['town'] AS town,
       won['production_field'] AS production_field,
       won['producing_formation'] AS producing_formation, won['well_name'] AS well_name,
       won['new_georeferenced_column'] AS new_georeferenced_column, records_aggregated
FROM keyed_measures m LEFT JOIN elected USING (api_well_number, reporting_year)
