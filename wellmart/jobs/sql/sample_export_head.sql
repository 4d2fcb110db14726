-- uses: missing_markers
SELECT row_no, if(list_contains(markers, COLUMNS(* EXCLUDE (row_no, markers))),
                  NULL, COLUMNS(* EXCLUDE (row_no, markers)))
FROM (SELECT *, (SELECT list(marker) FROM missing_markers WHERE is_general) AS markers
      FROM production_export ORDER BY row_no LIMIT 2000)
