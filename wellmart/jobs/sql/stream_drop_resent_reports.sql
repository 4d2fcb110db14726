SELECT DISTINCT * FROM late_reports
