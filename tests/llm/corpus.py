"""Helpers for building small test corpora. All prose is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ka lo mi ren tus vey dor ith ash um pel zan gre öl és".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "Two Words",
    "\x00",
    "😀 中文 ÄÖÜ",
    "12 34 !!",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket component copies digest id label metadata n position rank score seed shard "
    "size start text_hash text_id weight words"
).split()


def random_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def run_sql(data_dir: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()
