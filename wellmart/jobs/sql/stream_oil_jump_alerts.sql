-- uses: keyed_measures
SELECT DISTINCT report_id, r.api_well_number, r.reporting_year, r.oil_produced_bbl,
       h.reporting_year AS prev_year, h.oil_produced_bbl AS prev_oil,
       (r.oil_produced_bbl - prev_oil) / prev_oil AS decline_pct
FROM late_reports r
ASOF JOIN keyed_measures h ON h.api_well_number = r.api_well_number AND h.reporting_year < r.reporting_year
WHERE report_kind IN ('late', 'correction') AND prev_oil > 0
  AND (r.oil_produced_bbl > 2 * prev_oil OR r.oil_produced_bbl < prev_oil / 2)
