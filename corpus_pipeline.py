"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage reads the full output of the previous one, and all but the last preserve the schema. The first stage
drops null and empty texts. See each underlying operator for how it handles those when run standalone, and for
its handling of other nulls, ties and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import recipe
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.language_id import drop_rejected, fit_language_model
from wardlake.llm.mixing import mix_sources
from wardlake.llm.sharding import assign_shards
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.session import new_scratch_path
from wardlake.sources.inputs import load


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labeled documents and drop texts that match no known language."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, **recipe.SIMHASH_PARAMS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item from ``sf_dir``, even if reordered."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows keep their original id."""
    return mix_sources(docs, recipe.build_mix_config(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding the ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = load(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs
