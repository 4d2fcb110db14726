SELECT * FROM annual_production
UNION ALL
SELECT * EXCLUDE (report_id, report_kind, filed_at, received_at)
FROM (SELECT DISTINCT * FROM late_reports WHERE report_kind = 'late')
