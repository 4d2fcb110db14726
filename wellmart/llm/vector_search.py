"""Exact top-k inner-product search over quantised vectors in a bit-sliced index.

The index is a table with one row per block of vectors. Queries are also grouped into blocks, and
each pair of blocks is processed as one tile. Nothing is broadcast or collected, so both sides can
be large. Input vectors have ``vec_id`` and ``embedding`` columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from wellmart.llm.arrays import flatten_lists
from wellmart.llm.bit_slices import (
    pack_bits,
    to_bit_slices,
    top_k_rows,
    values_at,
    weighted_sums,
)
from wellmart.sources.scratch import materialize

QUANTISATION_SCALE = 256
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1024
TILES_PER_TASK = 16
# Number of words per bit slice summed at a time, across all queries in the current batch.
_WORKING_WORDS = 1024


def build_index(
    vectors: DataFrame, scale: int = QUANTISATION_SCALE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build a bit-sliced index, quantising each component as ``floor(scale * x)``.

    The result can be stored as a regular table. A vector is skipped if it or its id is null, if a
    component is null or non-finite, or if its quantised norm is at least 2^31, since scores could
    then overflow 64 bits.
    """
    schema = "ids array<long>, lows array<long>, depth long, slices binary"
    build_blocks = partial(_index_batches, block_rows=block_rows)
    return materialize(
        _quantise_vectors(vectors, scale).mapInArrow(build_blocks, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = QUANTISATION_SCALE,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products.

    Ties are broken by ascending id, and rows with the query's own id are excluded. If there are
    fewer than ``k`` candidates, all are returned. Invalid queries are skipped by the same rules as
    in ``build_index``. When dimensions differ, the shorter vector is zero-padded. Queries are
    deduplicated, but indexed rows are not.
    """
    queries = materialize(_quantise_vectors(queries, scale).distinct())
    n_index_buckets = max(index.count(), 1)
    n_query_buckets = max(math.ceil(queries.count() / block_queries), 1)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2 * parallelism, n_index_buckets * n_query_buckets // TILES_PER_TASK
    )

    def replicate_rows(df: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
        replicated = df.withColumn(
            bucket_col, explode(sequence(lit(0), lit(n_buckets - 1)))
        )
        return replicated.repartition(n_partitions, "lane", "group")

    bucketed_index = index.withColumn(
        "lane", pmod(F.hash("ids", "slices"), lit(n_index_buckets))
    )
    bucketed_queries = queries.groupBy(
        pmod(F.hash("vec_id", "levels"), lit(n_query_buckets)).alias("group")
    ).agg(collect_list(struct("vec_id", "levels")).alias("queries"))
    tiles = replicate_rows(bucketed_index, "group", n_query_buckets).join(
        replicate_rows(bucketed_queries, "lane", n_index_buckets).hint("merge"),
        ["lane", "group"],
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiles.mapInArrow(
            partial(_search_batches, k=k), "query_id long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # This check also rejects vectors with a null, NaN or infinite component.
    norm_in_range = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    levels = transform(scaled, lambda x: floor(x)).alias("levels")
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & norm_in_range)
    return valid_vectors.select(col("vec_id").cast("long"), levels)


def _to_matrix(levels: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest row)."""
    values, offsets = flatten_lists(levels)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(levels), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _index_batches(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            block = batch.slice(start, block_rows).sort_by("vec_id")
            levels = _to_matrix(block["levels"])
            min_levels = levels.min(0)
            slices = to_bit_slices(levels - min_levels)
            yield pa.record_batch(
                {
                    "ids": [block["vec_id"].to_numpy()],
                    "lows": [min_levels],
                    "depth": [len(slices)],
                    "slices": [slices.tobytes()],
                }
            )


def _search_batches(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_struct_array():
            yield from _search_tile(tile, k)


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    ids = tile["ids"].values.to_numpy()
    min_levels = tile["lows"].values.to_numpy()
    slices = np.frombuffer(tile["slices"].as_py(), "<u8")
    slices = slices.reshape(tile["depth"].as_py(), len(min_levels), -1)
    queries = tile["queries"].values
    batch_size = max(_WORKING_WORDS // slices.shape[2], 1)
    for start in range(0, len(queries), batch_size):
        query_ids, levels = queries.slice(start, batch_size).flatten()
        query_ids = query_ids.to_numpy()
        weights = _to_matrix(levels, len(min_levels))
        sums, offsets = weighted_sums(slices, weights)
        query_idx, row_idx = top_k_rows(sums, pack_bits(ids != query_ids[:, None]), k)
        scores = (
            values_at(sums, query_idx, row_idx)
            + (offsets + weights @ min_levels)[query_idx]
        )
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        )
