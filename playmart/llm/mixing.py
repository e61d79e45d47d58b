"""Resample sources to target weights, with a cap on the number of epochs per source.

Target sizes are computed by capped water-filling. Each source contributes all its documents for a whole number of
epochs, plus a seeded sample for the fractional epoch. The sample is defined by one hash cutoff per source, so applying
it does not require sorting the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playmart.llm.columns import (
    hash_to_fraction,
    packed,
    sanitize_text,
    unpack_with_results,
)
from playmart.llm.numbering import numbered
from playmart.operators.joins import SkewedKeys
from playmart.operators.layout import get_shuffle_partitions
from playmart.operators.ordered import SlicedWindow
from playmart.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    weight = get(
        lit([float(value) for value in cycle]), (col("number") % len(cycle)).cast("int")
    )
    return numbered(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, epochs: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    The plan is deterministic for the same rows and seed, regardless of partitioning or row order.

    A budget of ``epochs`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources. If every source is
    capped, the mix is smaller than the budget. Documents are never split, so a source can miss its target by at most
    half a document.

    A null source is treated as its own source, and a null text has size 0. Sources without a positive weight are
    excluded, and a source listed more than once uses its maximum weight. Rows with the same id and text count as
    separate documents; if only some of them fit the target, the number selected is deterministic but the choice of
    rows is not. Empty input produces an empty plan.

    Args:
        docs: Documents with ``doc_id``, ``text``, ``source`` and any other columns.
        weights: Source weights, with columns ``source`` and ``weight``.

    Returns:
        The input rows with ``size`` (in words), ``source_size``, ``target`` (per source, in words) and ``copies``.
        Existing columns with those names are replaced.
    """
    planned = _with_copy_counts(docs, weights, epochs, max_epochs, seed)
    return unpack_with_results(
        planned,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, epochs: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return each row unchanged, repeated the number of times computed by ``plan_mix``."""
    planned = _with_copy_counts(docs, weights, epochs, max_epochs, seed)
    return unpack_with_results(
        planned.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def water_fill(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target``, allocating the budget in proportion to ``weight`` without exceeding any row's ``cap``.

    Each iteration caps the sources that are saturated at the current level, then raises the level to redistribute
    their excess.
    """
    weighted = sources.filter(col("weight") > 0)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * level
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        num_capped, capped_total, uncapped_weight = weighted.agg(*aggs).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = max(level, (budget - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, epochs: float, max_epochs: float, seed: int
) -> DataFrame:
    word_count = regexp_count(sanitize_text("text"), lit(_WORD_PATTERN)).cast("long")
    packed_docs = packed(
        docs,
        origin=_origin(),
        draw=xxhash64(lit(seed), "doc_id", "text"),
        size=word_count,
    )
    draws = materialize(
        packed_docs.groupBy("origin", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )

    source_sizes = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_origin().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    limits = {
        "weight": greatest("weight", lit(0.0)),
        "cap": col("source_size") * float(max_epochs),
    }
    sources = materialize(
        source_sizes.join(weights, "origin", "left").withColumns(limits)
    )
    sources = water_fill(
        sources, epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    sources = sources.withColumn(
        "whole", floor(col("target") / greatest("source_size", lit(1)))
    )

    skewed_keys = SkewedKeys(draws, ["origin"])
    plan = sources.join(
        _find_sampling_cutoffs(draws, sources, skewed_keys), "origin", "left"
    )
    plan = materialize(
        plan.select(
            "origin", "source_size", "target", "whole", "last_draw", "last_rows"
        )
    )
    flagged = skewed_keys.join(packed_docs, plan).withColumn(
        "once_more", col("draw") <= col("last_draw")
    )
    if not plan.filter(col("last_rows").isNotNull()).isEmpty():
        flagged = _limit_cutoff_ties(flagged)
    return flagged.withColumn(
        "copies", col("whole") + when(col("once_more"), 1).otherwise(0)
    )


def _limit_cutoff_ties(df: DataFrame) -> DataFrame:
    """Sample only ``last_rows`` of the duplicates tied at a source's cutoff. Only the tied rows are range-sorted."""
    is_cutoff_tie = col("last_rows").isNotNull() & (col("draw") == col("last_draw"))
    ties = materialize(
        df.filter(is_cutoff_tie).withColumn("copy", monotonically_increasing_id())
    )
    ranked_ties = numbered(ties, ["origin"], ["copy"]).withColumn(
        "once_more", col("number") < col("last_rows")
    )
    return df.filter(~is_cutoff_tie).unionByName(ranked_ties.select(*df.columns))


def _origin() -> Column:
    return struct(col("source").cast("string").alias("source"))


def _find_sampling_cutoffs(
    draws: DataFrame, sources: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Find each source's hash cutoff, ``last_draw``, whose sample best approximates its fractional epoch.

    Duplicate rows share a ``draw`` hash. ``last_rows`` is the number of rows at the cutoff that fit the target, or
    null if they all fit.
    """
    slice_id = floor(
        hash_to_fraction(col("draw")) * get_shuffle_partitions(draws.sparkSession)
    )
    running_totals = SlicedWindow(["origin"], ["draw"], slice_id).with_running_sums(
        draws, so_far=col("size")
    )
    remainders = sources.select(
        "origin", (col("target") - col("whole") * col("source_size")).alias("rest")
    )
    remaining_budget = col("rest") - (col("so_far") - col("size"))
    doc_size = col("size") / col("rows")
    max_rows = ceil(try_divide(remaining_budget, doc_size) - 0.5)
    cutoff = struct(
        col("draw").alias("last_draw"),
        when(max_rows < col("rows"), max_rows).alias("last_rows"),
    )
    sampled = skewed_keys.join(running_totals, remainders).filter(
        doc_size / 2 < remaining_budget
    )
    return (
        sampled.groupBy("origin")
        .agg(F.max(cutoff).alias("last"))
        .select("origin", "last.*")
    )
