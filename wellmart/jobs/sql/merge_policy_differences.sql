-- uses: merge_well_years, merge_by_first_non_null, merge_by_most_frequent
WITH merged AS (
    SELECT 'usual' AS policy, * FROM merge_well_years
    UNION ALL SELECT 'first_non_null', * FROM merge_by_first_non_null
    UNION ALL SELECT 'most_frequent', * FROM merge_by_most_frequent
), stated AS (
    SELECT * FROM merged UNPIVOT INCLUDE NULLS (chosen FOR column_name IN (
        well_status_code, well_type_code, company_name, county, town,
        production_field, producing_formation, well_name, new_georeferenced_column))
    WHERE records_aggregated > 1
)
SELECT other.policy, column_name, count(*) AS repeated_well_years,
       count(*) FILTER (usual.chosen IS NULL AND other.chosen IS NOT NULL) AS filled,
       count(*) FILTER (usual.chosen != other.chosen) AS replaced
FROM stated usual JOIN stated other USING (api_well_number, reporting_year, column_name)
WHERE usual.policy = 'usual' AND other.policy != 'usual'
GROUP BY ALL
