"""Five-stage pipeline that turns raw documents into training shards.

Each stage reads the full output of the previous stage and is materialized as Parquet in the cluster's shared storage.
Every stage preserves extra columns, accepts null and duplicate ids, and returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.language import filter_by_language, train_language_model
from playmart.llm.mixing import assign_cyclic_weights, mix_sources
from playmart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from playmart.llm.queries import EPOCHS, MAX_EPOCHS, SHARDS, SOURCE_WEIGHTS, read_table
from playmart.llm.sharding import assign_shards
from playmart.scratch import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those it cannot classify confidently.

    Texts that are null or contain no letters are dropped. A missing or wrong label does not exclude a document.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 0.8 similarity over five-word shingles and keep each cluster's lowest-id row.

    Texts without words are never clustered, and are dropped only if both id and text are duplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share of words. Null counts as a source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``. Every row gets its own slot, including duplicates and rows without text."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs
