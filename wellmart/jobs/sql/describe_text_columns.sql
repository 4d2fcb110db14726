-- uses: merge_well_years
WITH counts AS (
    SELECT column_name, v, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM merge_well_years) ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS non_null, count(v) AS distinct_values,
       first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
FROM (SELECT unnest(['api_well_number', 'well_status_code', 'well_type_code', 'company_name', 'county',
                     'town', 'production_field', 'producing_formation', 'well_name',
                     'new_georeferenced_column']) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
