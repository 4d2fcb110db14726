-- uses: build_dim_well
WITH reported AS (
    SELECT api_well_number,
           arg_max(trim(company_name, ' '), (filed_at, report_id)) AS company,
           arg_max(upper(trim(well_status_code, ' ')), (filed_at, report_id)) AS status
    FROM late_reports
    WHERE report_kind IN ('late', 'correction') AND api_well_number IS NOT NULL
    GROUP BY ALL
)
SELECT md5(api_well_number) AS well_sk, api_well_number,
       coalesce(company, d.company_name) AS company_name,
       coalesce(status, d.well_status_code) AS well_status_code,
       coalesce(status_desc, 'Unknown / Not Applicable') AS well_status_desc,
       CASE WHEN d.well_sk IS NULL THEN 'inserted'
            WHEN coalesce(company, d.company_name) IS DISTINCT FROM d.company_name
              OR coalesce(status, d.well_status_code) IS DISTINCT FROM d.well_status_code THEN 'updated'
            ELSE 'unchanged' END AS change
FROM build_dim_well d FULL JOIN reported USING (api_well_number)
LEFT JOIN well_status_codes ON status_code = coalesce(status, d.well_status_code)
