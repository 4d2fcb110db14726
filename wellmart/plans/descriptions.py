"""Table descriptions, column descriptions and lineage for the core relations.

Descriptions are written to the catalog on every publish, so they survive rebuilds.
"""

from __future__ import annotations

from wellmart import filings
from wellmart.sources.warehouse import RelationDescription

_FILING_COLUMN_DESCRIPTIONS = {
    filings.WELL: "The well's 14-digit number: state, county, hole, sidetrack and completion.",
    filings.HOLE: "The five digits of the well number that identify the hole.",
    "sidetrack_code": "The two digits of the well number that identify the sidetrack.",
    "completion_code": "The two digits of the well number that identify the completion.",
    filings.YEAR: "The calendar year that is reported on.",
    filings.MONTHS: "The months of the year in which the well produced; should be 0 to 12.",
    filings.OIL: "Oil produced in the year, in barrels.",
    filings.GAS: "Gas produced in the year, in thousands of cubic feet.",
    filings.WATER: "Water produced in the year, in barrels.",
    filings.STATUS: "The code of the well's status, such as AC for active.",
    filings.TYPE: "The code of the well's type, such as GD for gas or OD for oil.",
    filings.COMPANY: "The operator who filed.",
    filings.COUNTY: "The county in which the well lies.",
    filings.TOWN: "The town within the county.",
    filings.FIELD: "The field that the well draws on.",
    filings.FORMATION: "The rock layer from which the well produces.",
    filings.WELL_NAME: "The well's lease and number.",
    filings.LOCATION: "The place with its latitude and longitude, as text.",
}

RAW = RelationDescription(
    "The accepted filings as loaded. A well and year can have several.",
    {
        **_FILING_COLUMN_DESCRIPTIONS,
        "file_id": "The delivered file that held the filing.",
        "record_no": "The filing's place in that file.",
        "unmapped": "The fields under headers that the column contract does not know.",
    },
)

STAGING = RelationDescription(
    "Every raw filing with fixed types, trimmed attributes and upper-case codes.",
    _FILING_COLUMN_DESCRIPTIONS,
)

WELL_YEARS = RelationDescription(
    "One row per well and year, with summed volumes and the attributes of its best filing.",
    {
        **_FILING_COLUMN_DESCRIPTIONS,
        **{
            name: f"{_FILING_COLUMN_DESCRIPTIONS[name]} All filings are summed."
            for name in filings.VOLUMES
        },
        filings.MONTHS: "The most months that any of the filings states, at most 12.",
        "records_aggregated": "How many filings were merged into the row.",
    },
)

DIM_WELL = RelationDescription(
    "One row per well, with lifetime totals and the attributes of its best year.",
    {
        **_FILING_COLUMN_DESCRIPTIONS,
        "well_sk": "The well's key in the star: the MD5 of its number.",
        "first_year": "The earliest year that was filed for the well.",
        "last_year": "The latest year that was filed for the well.",
        "lifetime_oil_bbl": "Oil over all years, in barrels.",
        "lifetime_gas_mcf": "Gas over all years, in thousands of cubic feet.",
        "lifetime_water_bbl": "Water over all years, in barrels.",
        "well_status_desc": "The status in words, or a default for an unlisted code.",
        "well_type_desc": "The type in words, or a default for an unlisted code.",
    },
)

DIM_YEAR = RelationDescription(
    "One row for each year that was filed.",
    {
        "year_sk": "The year's key in the star, which is the year itself.",
        "year": "The calendar year.",
        "is_current_year": "Whether this is the year of the as-of date.",
        "is_last_5_years": "Whether the year is at most four before that of the as-of date.",
        "decade_start": "The first year of the decade, such as 2010.",
        "decade_label": "The decade as it is written, such as 2010s.",
        "is_2001_plus": "Whether filings were already collected in this year.",
    },
)

# Direct upstream dependencies of each relation, identified by their report labels.
UPSTREAM_RELATIONS = {
    "staging": ("raw",),
    "well_years": ("staging",),
    "dim_year": ("well_years",),
    "dim_well": ("well_status_codes", "well_type_codes", "well_years"),
}


def describe_code_lookup(kind: str) -> RelationDescription:
    """Return the description of the status or type code lookup table."""
    return RelationDescription(
        f"The hand-kept list that explains well {kind} codes.",
        {
            f"{kind}_code": f"A {kind} code as it is filed.",
            f"{kind}_desc": f"What the {kind} code means.",
        },
    )
