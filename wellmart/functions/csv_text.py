"""Column expressions for parsing CSV text whose delimiter varies by row.

``from_csv`` requires one delimiter and one schema for all rows, and cannot report a record's field
count. All regex quantifiers here are possessive, so matching takes linear time and constant stack
space regardless of field length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def record_pattern(delimiters: Sequence[str]) -> str:
    """Build a regex that matches one non-empty record, excluding its line terminator.

    A quote opens a quoted field only at the start of a field, so a stray quote, as in ``5" casing``,
    does not consume subsequent records. An unterminated quoted field extends to the end of the text.
    """
    at_field_start = rf"(?<![^{re.escape(''.join(delimiters))}\n])"
    return rf'(?:[^"\r\n]++|{at_field_start}{_QUOTED_FIELD}?|"|\r(?!\n))++'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def mask_quoted(text: Column) -> Column:
    """Replace each quoted span with a placeholder to mask embedded delimiters and line breaks."""
    return regexp_replace(text, r'"[^"]*+"?', "x")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of a character in the text."""
    return length(text) - length(replace(text, lit(character)))


def detect_header_delimiter(
    header: Column, candidates: Sequence[str] = DELIMITERS
) -> Column:
    """Return the most frequent candidate outside quotes, or the first if there is no header."""
    masked_header = mask_quoted(header)
    scores = [
        struct(
            count_occurrences(masked_header, candidate),
            lit(-index),
            lit(candidate).alias("text"),
        )
        for index, candidate in enumerate(candidates)
    ]
    return array_max(array(*scores))["text"]


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields. The delimiter must be one non-alphanumeric character."""
    field_pattern = replace(
        lit(rf"({_QUOTED_FIELD}(?=\D)|[^\D]*+)\D"), lit("D"), delimiter
    )
    fields = regexp_extract_all(concat(record, delimiter), field_pattern, 1)
    plain_fields = split(record, concat(lit("\\"), delimiter))
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, unquoted).otherwise(field)
