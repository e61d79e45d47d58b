"""Match misspelled artists and titles to the catalog with an exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment intact and shift it by a bounded
offset. See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

Strings that share a segment form a block. A prolific artist or a common prefix can produce an oversized block, but
the same property holds for the text outside the shared segment (``rest``). Oversized blocks are therefore split
repeatedly on segments of that remainder, until they are small enough or the remainder is too short to split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    count,
    expr,
    length,
    levenshtein,
    lit,
    nullif,
    struct,
)

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.operators.joins import SkewedKeys, union_all
from playmart.operators.layout import ensure_parallelism
from playmart.operators.ranking import min_row_per_key
from playmart.plans.star import build_catalog_lookup
from playmart.scratch import materialize

MAX_EDITS = 2
# A block is oversized if it produces more than this many candidate pairs per member.
PAIRS_PER_MEMBER = 8


def find_fuzzy_matches(
    logs: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return each unmatched artist and song with its play count and nearest catalog entry within ``max_edits``.

    Ties are broken by artist name, then title, in ascending order.
    """
    entries = materialize(build_catalog_lookup(catalog).distinct())
    play_counts = (
        logs.filter(all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    unmatched = materialize(play_counts.join(entries, list(SONG_KEY), "left_anti"))
    candidates = edit_distance_join(
        unmatched,
        SONG_KEY,
        entries.toDF("artist_name", "title"),
        ("artist_name", "title"),
        max_edits,
    )
    best_matches = min_row_per_key(
        candidates, [*SONG_KEY, "plays"], ["distance", "artist_name", "title"]
    )
    return best_matches.select(*SONG_KEY, "artist_name", "title", "distance", "plays")


def edit_distance_join(
    left: DataFrame,
    left_fields: Sequence[str],
    right: DataFrame,
    right_fields: Sequence[str],
    max_edits: int,
    pairs_per_member: float = PAIRS_PER_MEMBER,
) -> DataFrame:
    """Return all distinct row pairs whose Levenshtein ``distance``, summed over the fields, is at most ``max_edits``.

    An edit inserts, deletes or replaces one code point.
    """
    candidates = find_candidate_pairs(
        left, left_fields, right, right_fields, max_edits, pairs_per_member
    ).distinct()
    distances = (
        nullif(levenshtein(*fields, max_edits), lit(-1))
        for fields in zip(left_fields, right_fields)
    )
    return candidates.withColumn("distance", sum(distances)).filter(
        col("distance") <= max_edits
    )


def find_candidate_pairs(
    left: DataFrame,
    left_fields: Sequence[str],
    right: DataFrame,
    right_fields: Sequence[str],
    max_edits: int,
    pairs_per_member: float = PAIRS_PER_MEMBER,
) -> DataFrame:
    """Return candidate row pairs for the distance check, once for each final block they share.

    Every pair within ``max_edits`` is included. The character-count parity bitmasks (``parities``) filter out most
    false positives, since an edit changes the counts of at most two characters.
    """
    identity_alignments = [
        (segment_index, 0, 0) for segment_index in range(max_edits + 1)
    ]
    alignments = _segment_alignments(max_edits)
    left_blocks = _build_initial_block(left, left_fields, "left")
    right_blocks = _build_initial_block(right, right_fields, "right")
    candidate_dfs = []
    while True:
        probes = _with_blocking_keys(left_blocks, max_edits, alignments)
        segments = materialize(
            _with_blocking_keys(right_blocks, max_edits, identity_alignments)
        )
        probe_skew = SkewedKeys(probes, ["block"], len(alignments))
        segment_skew = SkewedKeys(segments, ["block"])
        oversized_blocks = materialize(
            _find_oversized_blocks(probes, segments, max_edits, pairs_per_member)
        )
        done = oversized_blocks.isEmpty()
        final_segments = (
            segments
            if done
            else materialize(segment_skew.join(segments, oversized_blocks, "left_anti"))
        )
        # Force a sort-merge join, as size estimates miss that both sides are exploded. AQE splits skewed blocks.
        candidate_dfs.append(
            probes.drop("rest").join(final_segments.drop("rest").hint("merge"), "block")
        )
        if done:
            passes_parity_filter = (
                bit_count(col("left_parities").bitwiseXOR(col("right_parities")))
                <= 2 * max_edits
            )
            return (
                union_all(candidate_dfs)
                .filter(passes_parity_filter)
                .select("left.*", "right.*")
            )
        left_blocks = materialize(
            probe_skew.join(probes, oversized_blocks, "left_semi").distinct()
        )
        right_blocks = materialize(
            segment_skew.join(segments, oversized_blocks, "left_semi").distinct()
        )


def _build_initial_block(df: DataFrame, fields: Sequence[str], side: str) -> DataFrame:
    """Assign all rows to one block and concatenate their fields, which never increases the total edit distance."""
    columns = (
        struct("*").alias(side),
        lit(0).cast("bigint").alias("block"),
        concat(*fields).alias("rest"),
    )
    parities = expr(
        "aggregate(split(rest, ''), 0L, (bits, c) -> bits ^ shiftleft(bigint(c != ''), ascii(c) % 64))"
    )
    return materialize(
        df.filter(all_not_null(*fields))
        .select(*columns)
        .withColumn(f"{side}_parities", parities)
    )


def _segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the ``(segment_index, length_diff, shift)`` alignments to probe.

    Some intact segment n has at most n edits before it and at most ``max_edits - n`` after it, which bounds its shift.
    """
    return [
        (segment_index, length_diff, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _with_blocking_keys(
    df: DataFrame, max_edits: int, alignments: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Compute the next blocking key (``block``) and remaining text (``rest``) for each alignment.

    Segment boundaries are based on an original string that is ``growth`` characters shorter.
    """
    structs_sql = ", ".join(
        "named_struct('number', {}, 'growth', {}, 'shift', {})".format(*alignment)
        for alignment in alignments
    )
    start, end = (
        f"int(original * {boundary} div {max_edits + 1}) + shift"
        for boundary in ("number", "(number + 1)")
    )
    return (
        ensure_parallelism(df)
        .selectExpr("*", "length(rest) AS size")
        .selectExpr("*", f"inline(array({structs_sql}))")
        .selectExpr("*", "size - growth AS original")
        .selectExpr("*", f"{start} AS start", f"{end} AS end")
        .filter("original >= 0 AND start >= 0 AND end <= size")
        .selectExpr(
            *(f"`{name}`" for name in df.drop("block", "rest").columns),
            "xxhash64(block, number, original, substring(rest, start + 1, end - start)) AS block",
            "concat(substring(rest, 1, start), substring(rest, end + 1)) AS rest",
        )
    )


def _find_oversized_blocks(
    probes: DataFrame, segments: DataFrame, max_edits: int, pairs_per_member: float
) -> DataFrame:
    """Return the blocks that exceed ``pairs_per_member``, unless their remaining text is too short to split."""
    sides = probes, segments.filter(length("rest") > max_edits)
    probe_counts, segment_counts = (
        df.groupBy("block").count().filter(col("count") > pairs_per_member)
        for df in sides
    )
    block_sizes = probe_counts.toDF("block", "typed").join(
        segment_counts.toDF("block", "listed").hint("merge"), "block"
    )
    return block_sizes.filter(
        expr("typed / (typed + listed) * listed") > pairs_per_member
    ).select("block")
