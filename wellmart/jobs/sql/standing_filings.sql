-- The filings that remain after all reports, in the columns of annual_production.
WITH events AS (
    SELECT *, 0 AS place, 'late' AS report_kind FROM annual_production
    UNION ALL BY NAME
    SELECT * EXCLUDE (report_id, filed_at, received_at),
           row_number() OVER (ORDER BY filed_at, report_id) AS place
    FROM (SELECT DISTINCT * FROM late_reports)
)
SELECT * EXCLUDE (place, report_kind)
FROM events e
WHERE report_kind = 'late' AND (api_well_number IS NULL OR reporting_year IS NULL)
   OR report_kind IN ('late', 'correction')
      AND api_well_number IS NOT NULL AND reporting_year IS NOT NULL
      AND NOT EXISTS (
          FROM events later
          WHERE later.api_well_number = e.api_well_number AND later.reporting_year = e.reporting_year
            AND later.report_kind IN ('correction', 'withdrawal') AND later.place > e.place)
