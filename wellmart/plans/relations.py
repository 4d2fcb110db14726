"""Qualified names of the tables and views published in the warehouse."""

RAW = "raw.annual_production"
TYPED_EXPORT = "raw.typed_export"
STAGING = "staging.filings"

WELL_YEARS = "marts.well_years"
STATUS_CODES = "marts.well_status_codes"
TYPE_CODES = "marts.well_type_codes"
DIM_WELL = "marts.dim_well"
DIM_YEAR = "marts.dim_year"
FACT = "marts.fact_production"
WELL_HISTORY = "marts.well_history"
PRODUCING_WELL_SKETCHES = "marts.producing_well_sketches"

OIL_SCORES = "audit.next_year_oil_scores"
IDLE_RISK_SCORES = "audit.idle_risk_scores"
WELL_TYPE_SCORES = "audit.well_type_scores"

TOP_WELLS = "marts.kpi_top_wells_by_oil"
WELLS_BY_STATUS = "marts.kpi_wells_by_status"
NON_PRODUCTIVE_WELLS = "marts.kpi_non_productive_wells"

REVISED_WELL_YEARS = "marts.well_years_revised"
REPORT_LOG = "marts.star_report_log"
APPLIED_REPORTS = "marts.fact_applied_reports"
REPORTED_WELLS = "marts.dim_well_reported"
STORED_WELL_YEARS = "marts.well_years_stored"
MERGED_REPORTS = "marts.well_years_merged_reports"

STREAMED_RAW = "raw.streamed_production"
STREAMED_QUARANTINE = "raw.streamed_production_quarantine"
REPORTS = "raw.reports"
LIVE_WELL_YEARS = "marts.well_years_live"
LIVE_WELL_STATUS = "marts.well_status_live"
DAILY_QUALITY = "audit.daily_report_quality"
OIL_ALERTS = "audit.oil_jump_alerts"

FILE_PROFILES = "audit.file_profiles"
FILE_NULL_COUNTS = "audit.file_null_counts"
EXPORT_NULL_COUNTS = "audit.export_null_counts"
CHECK_REPORT = "audit.check_report"
STAGING_REPORT = "audit.staging_check_report"
MART_REPORT = "audit.mart_check_report"
FACT_REPORT = "audit.fact_check_report"
FAILING_ROWS = "audit.staging_failing_rows"
