"""SQL expression builders for cleaning string fields.

Each function takes a SQL expression for the field, such as a column name, and returns SQL. A contract
applies these rules to every column, and SQL strings need only one call to Spark per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from wellmart.functions.text import WHITE_SPACE, literal

_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)


def is_null_marker(field: str, markers: Iterable[str]) -> str:
    """Check whether the field exactly matches a null marker; a null field yields null."""
    return f"({field} IN ({', '.join(map(literal, markers))}))"


def stripped(field: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return f"if({_first_and_last_in_range(field, '!', '~')}, {field}, btrim({field}, {literal(WHITE_SPACE)}))"


def number(field: str) -> str:
    """Parse a double, allowing padding and comma thousands separators; invalid input becomes null.

    A plain cast would also accept ``1d``, ``NaN`` and ``0x1p3``. A string that starts and ends with
    a digit and has no ``x`` cannot be one of these; all other strings are validated by regex first.
    """
    is_safe_to_cast = f"{_first_and_last_in_range(field, '0', '9')} AND NOT ({field} LIKE ANY ('%x%', '%X%'))"
    normalized = f"replace(btrim({field}, {literal(WHITE_SPACE)}), ',')"
    # The lambda also makes Spark's codegen split a wide cleaning projection into small methods. A
    # single method would be too large for the JVM to optimise, and over twice as slow.
    validated = f"get(filter(array({normalized}), digits -> digits RLIKE {literal(_NUMBER_PATTERN)}), 0)"
    return (
        f"try_cast(if({is_safe_to_cast}, replace({field}, ','), {validated}) AS double)"
    )


def _first_and_last_in_range(field: str, low: str, high: str) -> str:
    """Check whether the first and last characters are both within an ASCII range.

    Only two bytes are inspected, so this is a cheap way to skip expensive cleanup of clean values.
    """
    last_byte = f"substring(binary({field}), -1)"
    return (
        f"{field} >= {literal(low)} AND {field} < {literal(chr(ord(high) + 1))} "
        f"AND {last_byte} >= binary({literal(low)}) AND {last_byte} <= binary({literal(high)})"
    )
