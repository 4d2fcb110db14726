-- uses: missing_markers
-- Every non-null field of the relation `records`, which the using statement supplies.
SELECT file_id, record_no, column_name, raw_text, marker IS NOT NULL AS is_marker,
       regexp_matches(column_name, '_produced_|^months_|_year$') AS is_numeric,
       if(is_marker, NULL,
          regexp_replace(raw_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS text,
       if(regexp_full_match(replace(text, ',', ''),
                            '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)'),
          try_cast(replace(text, ',', '') AS DOUBLE), NULL) AS number
FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (file_id, record_no)) INTO NAME column_name VALUE raw_text)
LEFT JOIN missing_markers ON marker = raw_text
