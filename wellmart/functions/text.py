"""Column expressions and SQL quoting helpers for strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import md5, regexp_replace, translate

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, commas and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def match_text(name: Column) -> Column:
    """Normalise a name for matching: uppercase ASCII, and drop whitespace and ASCII punctuation."""
    return regexp_replace(
        ascii_upper(name), rf"[{WHITE_SPACE}]|[\p{{ASCII}}&&[^A-Z0-9]]", ""
    )


def surrogate_key(natural_key: Column) -> Column:
    """Hash a natural key to a lowercase hex MD5 that is stable across loads, preserving nulls."""
    return md5(natural_key.cast("string"))
