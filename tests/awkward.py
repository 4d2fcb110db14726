"""Small edge-case input tables with many nulls, ties, duplicates and malformed strings.

All values, including the corrupted ones, are synthetic. They are sampled from short lists so that
every tie-breaking rule is exercised by at least one row.
"""

from __future__ import annotations

from random import Random

from tests.support import csv_text, report
from wellmart.filings import (
    COMPANY,
    FILING_CONTRACT,
    LOCATION,
    MONTHS,
    NUMERIC_COLUMNS,
    SOURCE_HEADERS,
    STATUS,
    TYPE,
    VOLUMES,
    WELL,
    YEAR,
)

SKEWED_WELL = "99000000000000"

_WELLS = [f"700010000{number}0000" for number in range(10)]
_MALFORMED_WELLS = [
    None,
    "",
    "7000100001",
    "70-001-00002",
    f"{_WELLS[3]} ",
    "700010009900",
    "é",
    "#1",
]
_LABELS = [
    None,
    None,
    "",
    "  ",
    " Ash ",
    "Ash",
    "ash",
    "\tAsh",
    "Ash\u00a0",
    "NA",
    "UNK",
    " unk ",
    'A "B", C; D|E',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "\uff5e",
    "\U0001f6e2",
    '"',
]
_CODES = [
    None,
    "AC",
    " ac ",
    "IN",
    "PA",
    "GD",
    "od",
    "OD",
    "NL",
    "",
    "XX",
    "UNK",
    "ZH",
    "\tAC",
]
_COMPANIES = [
    None,
    "",
    " ",
    "Ashgrove Oil",
    " Ashgrove Oil",
    "ASHGROVE-OIL",
    "Ashgrove Oyl",
    "Elm",
]
_LOCATIONS = [
    None,
    "Ash, ZZ (40.25, -50.0)",
    "Ash, ZZ (40.2504, -50.0)",
    "(-0.0, -0.1)",
    "(90.0, 180.0)",
    "(90.1, 0.0) (1.0, 1.0)",
    "(40, 50) (1.5, 2.5)",
    "Ash, ZZ (40.25, -50",
    "(1.0,2.0)",
]
_TYPED_VALUES = {
    WELL: [*_WELLS * 3, *_MALFORMED_WELLS, *[SKEWED_WELL] * 19],
    YEAR: [*range(2015, 2025)] * 4
    + [None, -5, 0, 1900, 2000, 2001, 2003, 2025, 10_000, 10**15],
    MONTHS: [None, None, -1, 0, 6, 12, 12, 12, 13, 14],
    **dict.fromkeys(
        VOLUMES, [None, None, None, 0.0, 0.0, -0.25, 0.25, 8.0, 8.0, 9.5, 4096.0]
    ),
    STATUS: _CODES,
    TYPE: _CODES,
    COMPANY: _COMPANIES,
    LOCATION: _LOCATIONS,
}
_VALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Unknown",
    "0",
    "-0",
    "12",
    " 12 ",
    "\u200312\t",
    "1,200.5",
    "1,5",
    "2.5",
    "1e3",
    "+.5",
    "12.",
    " ",
    "n.d.",
    "1d",
    "1f",
    "NAN",
    "0x1p3",
    "1 2",
    "١٢",
    "1_0",
    "1e",
    "1-2",
]
_VALID_TEXT_VALUES = {
    **_TYPED_VALUES,
    **dict.fromkeys(NUMERIC_COLUMNS, _VALID_NUMBERS),
    WELL: [*_WELLS, f" {_WELLS[0]}\u00a0", " ", " UNK ", SKEWED_WELL],
    YEAR: ["2004", "2004.00", "2,004", "2005", "2004.5", "2024", "2105", "1e30"],
}
_ALL_TEXT_VALUES = {
    **_VALID_TEXT_VALUES,
    **dict.fromkeys(NUMERIC_COLUMNS, [*_VALID_NUMBERS, "-1,000"]),
    WELL: [*_VALID_TEXT_VALUES[WELL], None, "UNK"],
    YEAR: [*_VALID_TEXT_VALUES[YEAR], None, "n.d."],
}
_TIMESTAMPS = [
    "2025-01-31T23:59:59.999999",
    "2025-02-01T00:00:00",
    "2025-02-02T00:00:00",
    "2025-02-02T00:00:00.000001",
    "2025-04-30T13:00:00",
]


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    filings = _generate_rows(rng, _TYPED_VALUES, 420)
    export_rows = _generate_rows(rng, _ALL_TEXT_VALUES, 300)
    row_numbers = rng.sample(range(-50, 5_000), len(export_rows) + 20)
    report_kinds = [
        "late",
        "late",
        "correction",
        "correction",
        "withdrawal",
        None,
        "Late",
    ]
    reports = [
        report(
            i,
            rng.choice(report_kinds),
            rng.choice(_TIMESTAMPS),
            row,
            rng.choice(_TIMESTAMPS),
        )
        for i, row in enumerate(
            _generate_rows(
                rng, {**_TYPED_VALUES, WELL: [*_TYPED_VALUES[WELL], "new"]}, 260
            )
        )
    ]
    return {
        "annual_production": filings + filings[:30] + [{}] * 2,
        "production_export": [
            {"row_no": row_number, **row}
            for row_number, row in zip(
                row_numbers, export_rows + export_rows[:20], strict=True
            )
        ],
        "production_files": [
            (i, f"file {i % 20}.csv", text) for i, text in enumerate(_files(rng))
        ],
        "late_reports": reports + reports[:40] + reports[:1] * 150,
        "well_status_codes": [
            ("AC", "Active"),
            ("IN", ' Idle, "for now" '),
            ("ZH", None),
            ("UNK", "NA"),
            ("ac", "Lower\ncase"),
            ("PA", ""),
            ("#1", "C:\\"),
        ],
        "well_type_codes": [
            ("GD", "Gas"),
            ("OD", "Öl\r\n≥ 1"),
            ("NL", "Gas"),
            ("NA", None),
        ],
    }


def _generate_rows(
    rng: Random, values_by_column: dict[str, list], n_rows: int
) -> list[dict]:
    return [
        {
            column: rng.choice(values_by_column.get(column, _LABELS))
            for column in FILING_CONTRACT.columns
        }
        for _ in range(n_rows)
    ]


def _files(rng: Random) -> list[str | None]:
    headers = list(SOURCE_HEADERS)
    layouts = [
        headers,
        headers[::-1],
        [*headers[:3], "Remarks", "COUNTY", *headers[3:], "County", "Remarks"],
        [name for name in headers if name not in ("Town", "Oil Produced, bbl")],
    ]
    files = [
        csv_text(
            _generate_rows(rng, _VALID_TEXT_VALUES, rng.randint(1, 9)),
            layout,
            delimiter=delimiter,
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        for layout in layouts
        for delimiter in ",;\t|"
    ]
    files += [csv_text(_generate_rows(rng, _ALL_TEXT_VALUES, 3)) for _ in range(12)]
    short_header = "API Well Number,Reporting Year,Town"
    return [
        *files,
        files[0],
        "\ufeff" + files[5].rstrip("\r\n"),
        None,
        "",
        "\ufeff",
        "\r\n\n",
        "No filings this year",
        csv_text([]),
        f"\n\n{short_header}\n\n1,2001\r\n\r\n2,2002,\n",
        f"{short_header}\n1,2001,Ash,surplus\n",
        f'{short_header}\n"",,\n',
        "a;b,c\n1;2;3\n4;5;6\n",
    ]
