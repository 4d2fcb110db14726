SELECT 'status' AS lookup, status_code AS code, nullif(status_desc, '') AS description
FROM well_status_codes WHERE status_code != ''
UNION ALL
SELECT 'type', type_code, nullif(type_desc, '') FROM well_type_codes WHERE type_code != ''
