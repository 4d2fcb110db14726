-- uses: ingest_csv_to_raw, csv_records, source_headers, missing_markers
WITH extras AS (
    SELECT file_id, record_no, header_name, fields[list_position(header, header_name)] AS field
    FROM (SELECT *, unnest(list_distinct(header)) AS header_name FROM csv_records)
    ANTI JOIN source_headers USING (header_name)
)
SELECT file_id, record_no, api_well_number, reporting_year, header_name,
       'extra_' || lower(regexp_replace(left(header_name, 40), '[^A-Za-z0-9]+', '_', 'g'))
           || '_' || left(md5(header_name), 12) AS stored_name,
       if(field IN (SELECT marker FROM missing_markers), NULL, field) AS extra_value
FROM ingest_csv_to_raw LEFT JOIN extras USING (file_id, record_no)
