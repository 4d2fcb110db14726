SELECT DISTINCT * FROM late_reports
WHERE report_kind IN ('correction', 'withdrawal')
  AND api_well_number IS NOT NULL AND reporting_year IS NOT NULL
