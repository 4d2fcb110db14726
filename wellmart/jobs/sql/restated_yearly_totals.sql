-- uses: keyed_measures, restating_reports
WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS as_of_month
    FROM late_reports
), statements AS (
    SELECT api_well_number, reporting_year, oil_produced_bbl, 'filing' AS report_kind FROM keyed_measures
    UNION ALL BY NAME
    SELECT * FROM restating_reports
), states AS (
    SELECT * FROM months JOIN statements
      ON coalesce(make_timestamp(epoch_us(received_at)), '-infinity') < as_of_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY as_of_month, api_well_number, reporting_year
                               ORDER BY filed_at DESC NULLS LAST, report_id DESC) = 1
)
SELECT as_of_month, reporting_year, count(*) AS wells,
       sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl, count(report_id) AS corrected_wells
FROM states WHERE report_kind != 'withdrawal' GROUP BY ALL
