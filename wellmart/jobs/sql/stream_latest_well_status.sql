SELECT api_well_number, reporting_year, report_id, filed_at,
       upper(trim(r.well_status_code, ' ')) AS well_status_code,
       coalesce(status_desc, 'Unknown / Not Applicable') AS well_status_desc,
       trim(company_name, ' ') AS company_name
FROM late_reports r LEFT JOIN well_status_codes ON status_code = upper(trim(r.well_status_code, ' '))
WHERE report_kind IN ('late', 'correction') AND api_well_number IS NOT NULL
  AND r.well_status_code IS NOT NULL AND reporting_year <= 2024
QUALIFY row_number() OVER (PARTITION BY api_well_number
                           ORDER BY reporting_year DESC, filed_at DESC, report_id DESC) = 1
