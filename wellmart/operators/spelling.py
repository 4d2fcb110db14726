"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, md5, unhex

from wellmart.operators.components import with_connected_components


def with_fuzzy_match_groups(df: DataFrame, text_col: str, min_length: int) -> DataFrame:
    """Add a ``component`` ID shared by equal strings and those connected through single edits.

    An edit inserts, deletes or substitutes one code point, and connects two strings only if both
    have at least ``min_length`` code points.

    Each string generates patterns with a wildcard replacing one character or inserted at one
    position. Two distinct strings are one edit apart if and only if they share a pattern, so
    linking each to the pattern's minimum hash connects all matches. A pattern matches at most one
    string per character of the alphabet, plus one, so it cannot become a hot key.
    """
    hashed = df.withColumn("_digest", unhex(md5(text_col)))
    patterns = (
        hashed.filter(length(text_col) >= min_length)
        .select("_digest", col(text_col).alias("text"))
        .distinct()
        .withColumn("head", expr("explode(sequence(0, length(text)))"))
        .withColumn(
            "covered", expr("explode(if(head < length(text), array(0, 1), array(0)))")
        )
        .withColumn(
            "rest",
            expr("unhex(md5(left(text, head) || substr(text, head + covered + 1)))"),
        )
    )
    min_hash = F.min("_digest").over(Window.partitionBy("head", "rest"))
    return with_connected_components(
        hashed, "_digest", patterns.select("_digest", min_hash)
    ).drop("_digest")
