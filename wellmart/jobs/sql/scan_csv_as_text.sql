-- uses: csv_records, source_headers
SELECT file_id, record_no, len(fields) AS field_count,
       f[1] AS api_well_number, f[2] AS county, f[3] AS company_name, f[4] AS api_hole_number,
       f[5] AS sidetrack_code, f[6] AS completion_code, f[7] AS well_type_code,
       f[8] AS production_field, f[9] AS well_status_code, f[10] AS well_name, f[11] AS town,
       f[12] AS producing_formation, f[13] AS months_in_production, f[14] AS gas_produced_mcf,
       f[15] AS water_produced_bbl, f[16] AS oil_produced_bbl, f[17] AS reporting_year,
       f[18] AS new_georeferenced_column
FROM (
    SELECT *, list_transform(names, lambda n: nullif(fields[list_position(header, n)], '')) AS f
    FROM (SELECT *, (SELECT list(header_name ORDER BY expected_position) FROM source_headers) AS names
          FROM csv_records)
)
