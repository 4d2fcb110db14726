-- uses: records=export_records, cleaned_fields
SELECT column_name, count(text) AS filled, count(number) AS number_like,
       count(*) FILTER (regexp_full_match(text, '0[0-9]+|[0-9]{10,}')) AS code_like,
       coalesce(max(length(raw_text)), 0)::INT AS max_length,
       CASE WHEN filled = 0 THEN 'empty' WHEN 10 * number_like < 9 * filled THEN 'text'
            WHEN 10 * code_like > filled THEN 'code' ELSE 'numeric' END AS suggested_type
FROM (SELECT column_name FROM (DESCRIBE production_export) WHERE column_name != 'row_no')
LEFT JOIN (SELECT * FROM cleaned_fields WHERE NOT is_marker) USING (column_name)
GROUP BY column_name
