-- uses: missing_markers
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY row_no) <= 5000 AS in_head, * EXCLUDE (row_no)
    FROM production_export
), fields AS (
    SELECT * FROM numbered UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (in_head))))
), header AS (
    SELECT generate_subscripts(names, 1)::INT AS column_position, unnest(names) AS column_name
    FROM (SELECT [
        'api_well_number', 'county', 'company_name', 'api_hole_number', 'sidetrack_code',
        'completion_code', 'well_type_code', 'production_field', 'well_status_code', 'well_name',
        'town', 'producing_formation', 'months_in_production', 'gas_produced_mcf',
        'water_produced_bbl', 'oil_produced_bbl', 'reporting_year', 'new_georeferenced_column'] AS names)
)
SELECT column_position, column_name,
       count(*) FILTER (in_head) AS head_records, count(marker) FILTER (in_head) AS head_nulls,
       count(in_head) AS records, count(marker) FILTER (in_head IS NOT NULL) AS null_count
FROM header LEFT JOIN fields USING (column_name)
LEFT JOIN missing_markers ON is_general AND marker = coalesce(field, '')
GROUP BY ALL
