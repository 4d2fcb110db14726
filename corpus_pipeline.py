"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmart.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each),
    ("decontamination", stages.keep_uncontaminated),
    ("source_mixing", stages.mix_sources),
    ("sharding", stages.shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass every stage, with their shard and position."""
    return stages.run_stages(spark, sf_dir, STAGES)
