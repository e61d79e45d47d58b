"""Queries that run each corpus operator on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id,
url), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from playmart.llm.chat import render_perspectives
from playmart.llm.decontamination import find_benchmark_passages
from playmart.llm.embedding_duplicates import find_embedding_duplicates
from playmart.llm.language import identify_languages, train_language_model
from playmart.llm.mixing import assign_cyclic_weights, plan_mix
from playmart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from playmart.llm.secrets import find_secrets, get_frequent_words
from playmart.llm.sharding import assign_shards
from playmart.llm.token_counts import count_tokens, read_piece_scores
from playmart.llm.url_rules import apply_url_rules

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MAX_EPOCHS = 2
SHARDS = 8
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    matches = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``, without normalizing its URL."""
    fields = ("host", "path", "verdict")
    rules = [
        struct(*(lit(value).alias(name) for name, value in zip(fields, rule)))
        for rule in URL_RULES
    ]
    rules = spark.range(1).select(inline(array(*rules)))
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, normalize=False
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, marked ``held_out``, are excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with each participant as the assistant, formatting ``loss_spans`` as ``start:end``."""
    rendered = render_perspectives(read_table(spark, data_dir, "conversations"))
    return rendered.withColumn("loss_spans", _listed(col("loss_spans"), "start", "end"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing the shards by byte size."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(0.85, shingle_words=3),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's full credential matches as ``kind:start:end``.

    Also returns counts and a digest of the fixed-pattern matches.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_matches(*kinds: str) -> Column:
        def to_sort_key(secret: Column) -> Column:
            rank = array_position(lit(list(kinds)), secret.kind)
            return struct(
                secret.match_start.alias("start"),
                rank,
                secret.kind.alias("kind"),
                secret.end.alias("end"),
            )

        return _listed(
            sort_array(transform(filter_by_kind(*kinds), to_sort_key)),
            "kind",
            "start",
            "end",
        )

    fixed_kinds = ("assign", "access", "hex")
    return find_secrets(docs, get_frequent_words(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        sha2(format_matches(*fixed_kinds), 256).alias("base_sha256"),
        format_matches(*fixed_kinds, "strong", "weak").alias("spans"),
        array_max("secrets.bits").alias("most_guess_bits"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using ``VOCABULARY_FILE`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    piece_scores = read_piece_scores(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), piece_scores)
    return token_counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, using a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def _listed(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(structs, lambda x: concat_ws(":", *(x[name] for name in fields))), ","
    )
