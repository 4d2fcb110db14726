-- uses: records=export_records, cleaned_fields, missing_markers
SELECT column_name, raw_text, cause, count(*) AS n
FROM (
    SELECT *, CASE WHEN is_marker THEN 'marker'
                   WHEN is_numeric THEN if(number IS NULL, 'not_a_number', NULL)
                   WHEN upper(text) IN (SELECT upper(marker) FROM missing_markers) THEN 'near_marker'
              END AS cause
    FROM cleaned_fields)
WHERE cause IS NOT NULL
GROUP BY ALL
