"""Prefilter rows by key with a Bloom filter, without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from wellmart.sources.scratch import materialize

# Maximum number of 64-bit words in a filter, which bounds its broadcast size. With five million
# keys, the false positive rate is about 1%.
FILTER_WORDS = 2**20

# Each key sets four bits in one word. The hash's high bits select them; its low bits pick the word.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys`` that treats null as a regular value.

    It has no false negatives, and all rows with the same key get the same result. False positives
    increase as the filter fills, so an exact match must follow. That step then shuffles only the
    candidate rows.
    """

    def __init__(self, keys: DataFrame):
        self._fields = keys.schema.fields
        words_df = (
            self._hashed(keys).groupBy("_word").agg(bit_or("_bits").alias("_set"))
        )
        self._words = broadcast(materialize(words_df))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._probed(df).filter("_passes").select(df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded from ``candidates``, whose keys definitely do not match."""
        return self._probed(df).filter("NOT _passes").select(df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        probed_df = self._hashed(df).join(self._words, "_word", "left")
        return probed_df.withColumn(
            "_passes", expr("(coalesce(_set, 0L) & _bits) = _bits")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Cast to the key schema, since equal numbers of different types hash differently.
        key_cols = (col(field.name).try_cast(field.dataType) for field in self._fields)
        return df.withColumn("_hash", xxhash64(*key_cols)).withColumns(
            {"_word": pmod("_hash", lit(FILTER_WORDS)), "_bits": expr(_BIT_MASK_SQL)}
        )
