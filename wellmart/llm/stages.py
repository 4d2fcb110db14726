"""Pipeline stages that turn raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last return document rows with the input schema unchanged, regardless of column
names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wellmart.llm import jobs
from wellmart.llm.decontamination import drop_contaminated
from wellmart.llm.mixing import MixtureSettings, mix_documents
from wellmart.llm.near_duplicates import drop_near_duplicates
from wellmart.llm.sharding import assign_shards
from wellmart.sources.scratch import materialize, create_temp_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Mixing runs after deduplication, so rebalance sources without repeating any document.
SINGLE_EPOCH_MIXTURE = MixtureSettings(budget=0.8, max_epochs=1.0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is treated as empty."""
    return jobs.quality_classifier(docs, data_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Documents with no words are kept. Null ids are dropped, as later stages cannot reference them.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop all rows of documents containing a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample 80% of the tokens, downsampling the largest sources most. Null counts as a source."""
    return mix_documents(docs, SINGLE_EPOCH_MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the ``virtual_slot``, ``shard`` and ``position`` columns."""
    return assign_shards(docs, create_temp_folder(spark), jobs.SHARDS)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet on shared storage."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
