SELECT side, row_number() OVER (PARTITION BY side ORDER BY row_no)::INT AS place, * EXCLUDE (side)
FROM (
    (SELECT 'head' AS side, * FROM production_export ORDER BY row_no LIMIT 10)
    UNION ALL
    (SELECT 'tail' AS side, * FROM production_export ORDER BY row_no DESC LIMIT 5)
)
