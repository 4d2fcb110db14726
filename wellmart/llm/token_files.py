"""Read and write a corpus as packed token ids.

A directory holds one token stream in ascending ``doc_id`` order, across files ordered by name. Each
file is a sequence of frames containing whole documents. Parquet is used only as a container, so
Spark can commit the files on any storage and task retries leave no orphaned output. Each frame is
one row:

    part           partition number of the file
    part_offset    number of token ids preceding the frame in that file
    doc_ids        ids of the documents in the frame
    lengths        token count of each document
    block_offsets  ``simple8b`` block offsets
    words          token ids packed with ``simple8b``
    crc32          checksum of the token ids as little-endian unsigned 32-bit integers
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, xxhash64

from wellmart.llm.arrays import (
    binary_array,
    chunks,
    list_array,
    lengths_to_offsets,
    text_or_empty,
)
from wellmart.llm.simple8b import PackedIds, decode, encode
from wellmart.llm.tokenizing import Encoder, choose_encoder, load_tokenizer

FRAME_TEXT_BYTES = 4 * 1024**2
FRAME_DOCUMENTS = 65_536

_FRAME_SCHEMA = (
    "part long, part_offset long, doc_ids array<long>, lengths array<long>, "
    "block_offsets array<long>, words binary, crc32 long"
)
# Frames are large and already packed, so use small row groups and disable compression.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write token files to a new directory.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file. Null or empty text produces only
    ``end_id``. All rows are written: null ids sort first, and duplicate ids are ordered by text
    hash. Raises an error if ``path`` already exists.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    encoder = choose_encoder(tokenizer)
    encode_frames = partial(
        _encode_frame_batches, tokenizer=tokenizer_bc, encoder=encoder, end_id=end_id
    )
    sort_keys = ("doc_id", xxhash64("text"))
    frames = (
        documents.select(col("doc_id").cast("long"), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_frames, _FRAME_SCHEMA)
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document in a directory of token files.

    ``start`` is the document's offset in the token stream, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. Corrupt frames raise an error. One token count per file
    is collected to the driver.
    """
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    n_ids = aggregate("lengths", lit(0).cast("long"), lambda acc, n: acc + n)
    part_sizes = dict(sorted(frames.groupBy("part").agg(F.sum(n_ids)).collect()))
    part_starts = dict(
        zip(part_sizes, itertools.accumulate(part_sizes.values(), initial=0))
    )
    return frames.mapInArrow(
        partial(
            _decode_frame_batches, part_starts=spark.sparkContext.broadcast(part_starts)
        ),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _encode_frame_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    encoder: Encoder,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    part_offset = 0
    for chunk in chunks(batches, FRAME_TEXT_BYTES, FRAME_DOCUMENTS):
        ids, offsets = encoder(tokenizer.value, chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        packed = encode(ids)
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "part_offset": [part_offset],
                "doc_ids": list_array(chunk["doc_id"], np.array([0, len(chunk)])),
                "lengths": [np.diff(offsets) + 1],
                "block_offsets": [packed.block_offsets],
                "words": [packed.words.tobytes()],
                "crc32": [zlib.crc32(ids)],
            }
        )
        part_offset += len(ids)


def _decode_frame_batches(
    batches: Iterable[pa.RecordBatch], part_starts: Broadcast
) -> Iterator[pa.RecordBatch]:
    for frame in itertools.chain.from_iterable(
        batch.to_struct_array() for batch in batches
    ):
        part = frame["part"].as_py()
        lengths = frame["lengths"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        words = np.frombuffer(frame["words"].as_py(), "<u8")
        packed = PackedIds(offsets[-1], words, frame["block_offsets"].values.to_numpy())
        ids = decode(packed).astype("<u4", copy=False)
        if zlib.crc32(ids) != frame["crc32"].as_py():
            raise ValueError(f"Damaged ids in part {part}: their checksum differs")
        yield pa.record_batch(
            {
                "doc_id": frame["doc_ids"].values,
                "start": part_starts.value[part]
                + frame["part_offset"].as_py()
                + offsets[:-1],
                "n_tokens": lengths,
                "ids": binary_array(ids, offsets),
            }
        )
