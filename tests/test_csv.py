"""Tests for CSV reading, profiling and writing against the standard library's csv module.

The edge-case fields and malformed files are synthetic.
"""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest

from tests.support import index_by_key, csv_text, make_df, read_csv_file, sorted_tuples
from wellmart.operators import csv_profile
from wellmart.sources import csv_files
from wellmart.sources.csv_export import (
    read_csv_export,
    write_csv_file,
    write_csv_folder,
)
from wellmart.sources.csv_scan import (
    FILE_ORDER,
    POSITION_COLUMNS,
    CsvFolder,
    scan_csv,
    scan_head,
)

COLUMN_NAMES = ["a", "b", "c"]
IDENTITY_HEADERS = dict(zip(COLUMN_NAMES, COLUMN_NAMES, strict=True))
SINGLE_LINE_FRAGMENTS = [
    "007",
    " ",
    "\t",
    ",",
    ";",
    "|",
    '"',
    "\\",
    "#",
    "é",
    "\U0001f6e2",
    "NA",
    "'",
]
FRAGMENTS = [*SINGLE_LINE_FRAGMENTS, "\n", "\r\n"]


def random_records(count: int, fragments=FRAGMENTS, seed: int = 0) -> list[dict]:
    rng = Random(seed)
    return [
        {
            name: "".join(rng.choices(fragments, k=rng.randint(0, 9))) or None
            for name in COLUMN_NAMES
        }
        for _ in range(count)
    ]


def make_file_table(spark, *contents: str | None):
    rows = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    return make_df(spark, "file_id bigint, file_name string, content string", rows)


def scan_csv_contents(
    spark, *contents: str, delimiter: str | None = None
) -> list[tuple]:
    records_df = csv_files.scan_files(
        make_file_table(spark, *contents), IDENTITY_HEADERS, delimiter
    )
    return sorted_tuples(records_df, "file_id", "record_no", *COLUMN_NAMES)


def test_all_dialects_round_trip_losslessly(spark):
    records = random_records(80)
    contents = [
        bom
        + csv_text(
            records,
            headers,
            delimiter=delimiter,
            lineterminator=line_end,
            quoting=quoting,
        )
        for delimiter in ",;\t|"
        for bom, line_end, headers in [
            ("", "\n", COLUMN_NAMES),
            ("\ufeff", "\r\n", COLUMN_NAMES[::-1]),
        ]
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    assert scan_csv_contents(spark, *contents) == [
        (file_id, record_no, *record.values())
        for file_id in range(len(contents))
        for record_no, record in enumerate(records, start=1)
    ]


def test_block_splitting_preserves_records_and_record_numbers(spark):
    records = random_records(7 * csv_files.BLOCK_RECORDS + 1)
    content = "\ufeff\n" + csv_text(records, COLUMN_NAMES, lineterminator="\r\n\n")
    assert csv_files.split_into_blocks(make_file_table(spark, content)).count() == 8
    assert scan_csv_contents(spark, content) == [
        (0, record_no, *record.values())
        for record_no, record in enumerate(records, start=1)
    ]


def test_one_megabyte_field_is_not_truncated(spark):
    field = 'x"\n,' * 250_000
    assert scan_csv_contents(spark, csv_text([{"b": field}], COLUMN_NAMES)) == [
        (0, 1, None, field, None)
    ]


def test_unescaped_quote_does_not_consume_later_records(spark):
    assert scan_csv_contents(spark, 'a,b\n1,5" casing\n2,7" casing\n') == [
        (0, 1, "1", '5" casing', None),
        (0, 2, "2", '7" casing', None),
    ]


def test_scan_files_keeps_unmapped_columns_and_uses_first_duplicate_header(spark):
    files_df = make_file_table(spark, "a,A,a,x\n1,2,3\n1,2,3,4,5\n")
    rows = index_by_key(csv_files.scan_files(files_df, IDENTITY_HEADERS), "record_no")
    assert (rows[1]["a"], dict(rows[1]["unmapped"])) == ("1", {"A": "2", "x": None})
    assert [rows[record_no]["too_long"] for record_no in (1, 2)] == [False, True]


@pytest.mark.parametrize("delimiter", ["^", ".", "]", "\\", " "])
def test_accepts_custom_delimiter(spark, delimiter):
    records = [{"a": "1,2", "b": f"x{delimiter}y"}, {"a": "3", "c": "4"}]
    assert scan_csv_contents(
        spark, csv_text(records, COLUMN_NAMES, delimiter=delimiter), delimiter=delimiter
    ) == [
        (0, 1, "1,2", f"x{delimiter}y", None),
        (0, 2, "3", None, "4"),
    ]


@pytest.mark.parametrize("delimiter", ["", "ab", "a", '"', "\n"])
def test_rejects_invalid_delimiter(spark, delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        scan_csv_contents(spark, "a\n", delimiter=delimiter)


def test_head_null_counts_stop_at_record_limit_mid_block(spark):
    records = [
        {"a": "NA" if i >= 4_998 else "x" * 40, "b": "UNK"} for i in range(6_500)
    ]
    blocks_df = csv_profile.profile_blocks(
        make_file_table(spark, csv_text(records, COLUMN_NAMES))
    )
    columns = ["header_name", "head_records", "head_nulls", "records", "null_count"]
    assert sorted_tuples(csv_profile.null_counts(blocks_df), *columns) == [
        ("a", 5_000, 2, 6_500, 1_502),
        ("b", 5_000, 0, 6_500, 0),
        ("c", 5_000, 5_000, 6_500, 6_500),
    ]
    summary = csv_profile.summarise_files(blocks_df).first()
    assert (summary.record_count, summary.preview) == (
        6_500,
        [["x" * 40, "UNK", ""]] * 10,
    )


def test_profiles_large_file_of_blank_lines(spark):
    summary_df = csv_profile.summarise_files(
        csv_profile.profile_blocks(make_file_table(spark, "\n" * 200_000))
    )
    assert sorted_tuples(summary_df, "header_names", "record_count") == [(None, 0)]


def test_delimiter_detection_can_scan_entire_file(spark):
    files_df = make_file_table(spark, "a,b\n" * 20_000 + "a;b\n" * 30_000)
    columns = ("delimiter", "agreeing_lines", "sampled_lines")
    assert sorted_tuples(csv_profile.detect_delimiters(files_df), *columns) == [
        (",", 16_384, 16_384)
    ]
    assert sorted_tuples(csv_profile.detect_delimiters(files_df, None), *columns) == [
        (";", 30_000, 50_000)
    ]


@pytest.fixture
def session(spark):
    """Return a Spark session that reads files in 1 KiB splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "pieces", [SINGLE_LINE_FRAGMENTS, FRAGMENTS], ids=["one line", "line breaks"]
)
def test_scan_csv_round_trips_in_file_order(session, tmp_path, pieces, line_end):
    records = random_records(300, pieces)
    records[150]["b"] = "".join(pieces) * 200
    text = csv_text(records, COLUMN_NAMES, delimiter=";", lineterminator=line_end)
    (tmp_path / "export.csv").write_text(
        f"\ufeff{text}{line_end}", encoding="utf-8", newline=""
    )
    df = scan_csv(session, str(tmp_path)).orderBy(*FILE_ORDER).select(COLUMN_NAMES)
    assert df.toArrow().to_pylist() == records


def test_mixed_line_endings_and_unescaped_quotes_match_stdlib_reader(session, tmp_path):
    rng = Random(1)
    multiline_field = '"' + "z\n" * 900 + '"'
    fields = [
        "",
        "NA",
        '5" casing',
        '"x\ny"',
        '"\r\n"',
        '""""',
        '",\n""\n"',
        multiline_field,
    ]
    edge_case_records = (
        ",".join(rng.choices(fields, [9] * 7 + [1], k=2))
        + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(500)
    )
    texts = [
        'a,b\r\n1,"x\ny"\n2,p\n3,q\n4,r\n',
        'a,b\n1,NA\r\n2,"x\r\ny"\r\n3,"never closed',
        "\n" * 3000 + f"{multiline_field},b\n" + "".join(edge_case_records),
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_text(text, newline="")
    blocks_df = CsvFolder(session, str(tmp_path)).blocks()
    assert blocks_df.count() > 20
    actual = csv_files.split_records(blocks_df).orderBy(*FILE_ORDER).collect()
    parsed_files = (
        filter(None, csv.reader(io.StringIO(text, newline=""))) for text in texts
    )
    expected = [
        (header, record_no, record)
        for header, *records in parsed_files
        for record_no, record in enumerate(records, start=1)
    ]
    # An unterminated field keeps its opening quote to show that it is malformed.
    expected[6][2][1] = '"never closed\n'
    assert [(row.header, row.record_no, row.fields) for row in actual] == expected


def test_unterminated_field_is_capped_at_max_record_bytes(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr("wellmart.sources.csv_lines.MAX_RECORD_BYTES", 3000)
    (tmp_path / "export.csv").write_text('a,b\n1,"oops\n' + "2,fine\n" * 2000)
    values = [
        value for (value,) in sorted_tuples(scan_csv(session, str(tmp_path)), "b")
    ]
    assert values.count("fine") > 1800 and max(map(len, values)) < 3000


def test_scan_head_does_not_read_entire_file(spark, tmp_path):
    records = random_records(40_000, [*FRAGMENTS, "\n" * 9])
    (tmp_path / "0 [empty].csv").touch()
    (tmp_path / "1 [short].csv").write_text(
        csv_text(records[:5], COLUMN_NAMES), newline=""
    )
    # Deliberately truncate this file so that reading it to the end would raise.
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(csv_text(records[5:], COLUMN_NAMES).encode())[:-999]
    )
    head_df = (
        scan_head(spark, str(tmp_path), 30).orderBy(*FILE_ORDER).select(COLUMN_NAMES)
    )
    assert head_df.toArrow().to_pylist() == records[:30]


def test_inferred_types_match_loader_and_cover_all_columns(spark):
    rows = [
        ("1e3", "007", "1d", None),
        (".5", "12", "x", "UNK"),
        ("\t1,200 ", "UNK", "3", "NA"),
    ]
    records_df = make_df(
        spark, "a string, b string, c string, d string", [*rows, ("UNK", *[None] * 3)]
    )
    types_df = csv_profile.infer_column_types(
        records_df, records_df.columns, ["NA", "UNK"]
    )
    assert sorted_tuples(types_df, "column_name", "filled", "suggested_type") == [
        ("a", 3, "numeric"),
        ("b", 2, "code"),
        ("c", 3, "text"),
        ("d", 0, "empty"),
    ]


def test_scan_csv_handles_unescaped_quotes_and_multiline_fields(session, tmp_path):
    (tmp_path / "export.csv").write_text('a,b\n1,5"\n2,"x\ny"\n3" pipe,"z\n"\n')
    assert sorted_tuples(scan_csv(session, str(tmp_path)), "a", "b") == [
        ("1", '5"'),
        ("2", "x\ny"),
        ('3" pipe', "z\n"),
    ]


@pytest.mark.parametrize("field", ['"x,y"', '"x,\ny"'])
def test_scan_csv_reports_field_count_of_ragged_records(session, tmp_path, field):
    (tmp_path / "export.csv").write_text(f"a,b,c\n1\n2,2,3\n3,{field},3,4\n")
    df = scan_csv(session, str(tmp_path)).select("a", "field_count")
    assert sorted_tuples(df) == [("1", 1), ("2", 3), ("3", 4)]


def test_scan_csv_renames_duplicate_headers_after_first_occurrence(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "export.csv").write_text(
        "a,A,,a,file_name,x.y\n1,2,3,4,5,6\n"
    )
    assert scan_csv(spark, str(tmp_path)).drop(*POSITION_COLUMNS).first().asDict() == {
        "a": "1",
        "A (2)": "2",
        "unnamed": "3",
        "a (3)": "4",
        "file_name (2)": "5",
        "x.y": "6",
    }


def test_scan_csv_rejects_files_with_mismatched_headers(session, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"2\n"\n')
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv(session, str(tmp_path)).collect()


def test_written_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    records = random_records(400, [*FRAGMENTS, "\r"])
    df = make_df(spark, "a string, b string, c string", records)
    write_csv_folder(df.repartition(3), str(tmp_path / "folder"))
    assert sorted_tuples(
        read_csv_export(spark, str(tmp_path / "folder"), df.schema)
    ) == sorted_tuples(df)
    write_csv_file(df, str(tmp_path / "one.csv"))
    assert read_csv_file(str(tmp_path / "one.csv")) == [
        COLUMN_NAMES,
        *([field or "" for field in record.values()] for record in records),
    ]


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    for count in (5, 2):
        write_csv_folder(spark.range(count), str(tmp_path / "export"))
    assert read_csv_export(spark, str(tmp_path / "export"), "id bigint").count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv_folder(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
