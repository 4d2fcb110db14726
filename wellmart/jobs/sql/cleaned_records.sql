-- uses: cleaned_fields
SELECT file_id, record_no,
       t['api_well_number'] AS api_well_number, t['county'] AS county,
       t['company_name'] AS company_name, t['api_hole_number'] AS api_hole_number,
       t['sidetrack_code'] AS sidetrack_code, t['completion_code'] AS completion_code,
       upper(t['well_type_code']) AS well_type_code, t['production_field'] AS production_field,
       upper(t['well_status_code']) AS well_status_code, t['well_name'] AS well_name,
       t['town'] AS town, t['producing_formation'] AS producing_formation,
       n['months_in_production'] AS months_in_production, n['gas_produced_mcf'] AS gas_produced_mcf,
       n['water_produced_bbl'] AS water_produced_bbl, n['oil_produced_bbl'] AS oil_produced_bbl,
       n['reporting_year'] AS reporting_year,
       t['new_georeferenced_column'] AS new_georeferenced_column
FROM records LEFT JOIN (
    SELECT file_id, record_no,
           map(list(column_name), list(text)) AS t, map(list(column_name), list(number)) AS n
    FROM cleaned_fields GROUP BY ALL
) USING (file_id, record_no)
