SELECT 'well_status_code' AS column_name, status_code AS code FROM well_status_codes
UNION ALL
SELECT 'well_type_code', type_code FROM well_type_codes
