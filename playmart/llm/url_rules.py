"""Match URLs against allow and block rules using a sort-merge range join.

Host labels are reversed, so ``example.net`` and ``/en/`` become the key ``net.example?/en/``, and the rule
matches the interval of keys with that prefix. A URL gets a probe key for its host and for each parent domain
that a rule could name. Rules and URLs are range-partitioned on the same boundaries and sorted together, and a
single sweep over each partition maintains a stack of open rule intervals. Neither side is broadcast, so the
rules table can be as large as the pages table.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    when,
)

from playmart.llm.columns import ascii_lower, sanitize_text
from playmart.operators.layout import get_shuffle_partitions

# Group 1 is the host and group 2 the path. Neither can contain "?" or "#", so keys use these as separators.
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sampling only determines the partition boundaries. It never affects a verdict.
_SAMPLES_PER_RANGE = 40
_MAX_BOUNDARY_LENGTH = 512


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    normalize: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the verdict of the longest matching rule for each URL, or ``default`` if none matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties on length go to
    the longer host, then to ``block``. A rule without a path matches every path, and one without a host or a
    verdict is ignored. A null URL, or one without ``://``, has an empty host and path and matches no rule. Every
    input row produces an output row, including duplicates and rows with a null id. Other columns are ignored.
    URLs are never truncated. Empty input produces empty output, and with no rules every page gets ``default``.

    Args:
        rules: ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``.
        normalize: Strip the user info, port and trailing dot from the host, and treat an empty path as ``/``.

    Returns:
        The id, the URL, ``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict``.
    """
    intervals = _build_rule_intervals(rules)
    depths = [row.depth for row in intervals.select("depth").distinct().collect()] or [
        1
    ]
    # Salt the grouping key with the partition id, so that a heavily duplicated row cannot skew a single task.
    page = struct(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        spark_partition_id().alias("part"),
    )
    pages = pages.select(page.alias("page"))
    host, path = _parse_host_and_path(sanitize_text("page.url"), normalize)
    probes = _build_probe_keys(
        pages.select("page", host.alias("host"), path.alias("path")), depths
    )

    bounds = _cuts(probes, pages.count() * len(depths))
    range_udf = arrow_udf(
        lambda keys: pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], "int32"
        ),
        "int",
    )
    # The byte 0xFF never appears in UTF-8, so appending it gives an upper bound for a prefix's interval.
    range_ids = sequence(range_udf("key"), range_udf(concat("key", lit(b"\xff"))))
    replicated_rules = intervals.withColumn("ranges", range_ids).select(
        "key", "rule", explode_outer("ranges").alias("range")
    )
    combined = probes.withColumn("range", range_udf("key")).unionByName(
        replicated_rules, allowMissingColumns=True
    )
    ordered = combined.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        "key"
    )
    matches = ordered.mapInArrow(_sweep, combined.select("page", "rule").schema)

    return (
        matches.groupBy("page")
        .agg(
            F.max("rule").alias("best"),
            (count("*") / len(depths)).cast("int").alias("repeats"),
        )
        .select("page", "best", explode(sequence(lit(1), "repeats")))
        .select(
            col("page.id").alias(id_column),
            col("page.url").alias(url_column),
            host.alias("host"),
            path.alias("path"),
            col("best.name").alias("rule"),
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _parse_host_and_path(url: Column, normalize: bool) -> tuple[Column, Column]:
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    if normalize:
        return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", ""), when(
            path == "", "/"
        ).otherwise(path)
    return host, path


def _reversed_labels(host_column: str) -> Column:
    return reverse(split(host_column, r"\."))


def _key(labels: Column, *suffix_parts: Column) -> Column:
    return concat(array_join(labels, "."), lit("?"), *suffix_parts).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each rule's ``key``, ``depth`` in host labels, and ``rule``, a struct whose maximum takes precedence."""
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    valid_rules = rules.filter(
        (host != "") & ~path.rlike("[?#]") & col("verdict").isNotNull()
    )
    deduped = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    name = concat("host", "path")
    labels = _reversed_labels("host")
    lengths = length(name).alias("length"), length("host").alias("host_length")
    rule = struct(*lengths, name.alias("name"), "verdict")
    return deduped.select(
        _key(labels, col("path")).alias("key"),
        size(labels).alias("depth"),
        rule.alias("rule"),
    )


def _build_probe_keys(pages: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Build one key per page and rule depth, salted with a hash of the page to spread a hot URL across ranges."""
    suffix_parts = (col("path"), lit("#"), F.hex(F.hash("page")))
    keys = array(
        *(
            _key(F.slice(_reversed_labels("host"), 1, depth), *suffix_parts)
            for depth in depths
        )
    )
    return pages.select("page", explode(keys).alias("key"))


def _cuts(probes: DataFrame, num_probes: int) -> list[bytes]:
    """Sample boundary keys that split the probes into roughly equal ranges, one per shuffle partition."""
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(probes.sparkSession)
    sample = probes.sample(min(1.0, sample_size / max(num_probes, 1)), seed=0).limit(
        2 * sample_size
    )
    keys = sorted(
        bytes(key)
        for (key,) in sample.select(substring("key", 1, _MAX_BOUNDARY_LENGTH)).collect()
    )
    return sorted(set(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost open rule. Prefix intervals are nested or disjoint, so they close LIFO."""
    stack: list[tuple[bytes, dict | None]] = [(b"", None)]
    for batch in batches:
        matched_rules = []
        for key, rule in zip(batch["key"].to_pylist(), batch["rule"].to_pylist()):
            while not key.startswith(stack[-1][0]):
                stack.pop()
            if rule:
                stack.append((key, rule))
            else:
                matched_rules.append(stack[-1][1])
        pages = batch["page"].filter(batch["rule"].is_null())
        yield pa.record_batch(
            {"page": pages, "rule": pa.array(matched_rules, batch["rule"].type)}
        )
