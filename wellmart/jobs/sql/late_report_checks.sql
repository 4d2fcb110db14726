SELECT 'unique' AS check_name, 'report_id' AS column_name,
       report_id::VARCHAR AS offending_value, count(*) AS n
FROM late_reports GROUP BY report_id HAVING n > 1
UNION ALL
SELECT 'accepted_values', 'report_kind', report_kind, count(*)
FROM late_reports WHERE report_kind NOT IN ('late', 'correction', 'withdrawal') GROUP BY report_kind
UNION ALL
SELECT 'relationships', 'api_well_number', api_well_number, count(*)
FROM late_reports ANTI JOIN annual_production USING (api_well_number)
WHERE api_well_number IS NOT NULL GROUP BY api_well_number
