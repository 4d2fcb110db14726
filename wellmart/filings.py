"""Constants for annual well production filings: column names, codes and limits."""

from wellmart.contract import ColumnContract

WELL = "api_well_number"
YEAR = "reporting_year"
HOLE = "api_hole_number"
MONTHS = "months_in_production"
OIL = "oil_produced_bbl"
GAS = "gas_produced_mcf"
WATER = "water_produced_bbl"
STATUS = "well_status_code"
TYPE = "well_type_code"
COMPANY = "company_name"
COUNTY = "county"
TOWN = "town"
FIELD = "production_field"
FORMATION = "producing_formation"
WELL_NAME = "well_name"
LOCATION = "new_georeferenced_column"

KEY = (WELL, YEAR)
VOLUMES = (OIL, GAS, WATER)
MEASURES = (MONTHS, *VOLUMES)
ATTRIBUTES = (
    STATUS,
    TYPE,
    COMPANY,
    COUNTY,
    TOWN,
    FIELD,
    FORMATION,
    WELL_NAME,
    LOCATION,
)

# Maps each header of a filing CSV to its target column, in file order.
SOURCE_HEADERS = {
    "API Well Number": WELL,
    "County": COUNTY,
    "Company Name": COMPANY,
    "API Hole Number": HOLE,
    "Sidetrack Code": "sidetrack_code",
    "Completion Code": "completion_code",
    "Well Type Code": TYPE,
    "Production Field": FIELD,
    "Well Status Code": STATUS,
    "Well Name": WELL_NAME,
    "Town": TOWN,
    "Producing Formation": FORMATION,
    "Months in Production": MONTHS,
    "Gas Produced, Mcf": GAS,
    "Water Produced, bbl": WATER,
    "Oil Produced, bbl": OIL,
    "Reporting Year": YEAR,
    "New Georeferenced Column": LOCATION,
}

# Placeholders that filers use for missing values.
SOURCE_NULL_MARKERS = ("Not Applicable", "UNK", "Unknown")

# The codes that staging accepts without a warning.
ACCEPTED_CODES = {STATUS: ("AC", "IN", "NR", "PA", "VP"), TYPE: ("GD", "OD", "NL")}

# The statuses after which a well no longer has to file: plugged, and permit voided.
CLOSED_STATUSES = ("PA", "VP")

# The first year for which filings were collected.
FIRST_YEAR = 2001

# A late report has these metadata columns, followed by the filing columns.
REPORT_COLUMNS = ("report_id", "report_kind", "filed_at", "received_at")
REPORT_KINDS = ("late", "correction", "withdrawal")

NUMERIC_COLUMNS = (MONTHS, GAS, WATER, OIL, YEAR)

FILING_CONTRACT = ColumnContract(
    table="annual_production",
    headers=SOURCE_HEADERS,
    markers=SOURCE_NULL_MARKERS,
    stripped=tuple(
        name for name in SOURCE_HEADERS.values() if name not in NUMERIC_COLUMNS
    ),
    upper_cased=(STATUS, TYPE),
    numeric=NUMERIC_COLUMNS,
    key=KEY,
    non_null=KEY,
    non_negative=(MONTHS, GAS, WATER, OIL),
)

# SQL expressions shared by the published views and the DataFrame plans.
HAS_KEY = f"{WELL} IS NOT NULL AND {YEAR} IS NOT NULL"
NO_VOLUME = f"({OIL} = 0 AND {GAS} = 0)"
NO_MONTHS = f"({MONTHS} = 0)"
IS_IDLE = f"({NO_VOLUME} OR {NO_MONTHS})"
IS_UPSERT = "report_kind IN ('late', 'correction')"
IS_RESTATEMENT = f"report_kind IN ('correction', 'withdrawal') AND {HAS_KEY}"
FILING_ORDER = "struct(filed_at, report_id)"
