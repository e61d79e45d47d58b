"""Primary key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from playmart.operators.joins import union_all
from playmart.schemas import Table


def find_key_violations(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each dimension's duplicate keys, with the conflicting columns listed in ``differing``."""
    return union_all(
        _find_duplicate_keys(table, dimension)
        for table, dimension in dimensions.items()
    )


def key_coverage(fact: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Measure the row loss and fan-out from joining the fact table to each dimension.

    Out of ``fact_rows``, an inner join drops ``null_keys`` and ``orphan_rows`` and returns ``joined_rows``.
    ``orphan_keys`` counts the distinct keys missing from the dimension. Both sides are pre-aggregated by key.
    """
    return union_all(
        _dimension_coverage(fact, table, dimension)
        for table, dimension in dimensions.items()
    )


def _dimension_coverage(
    fact: DataFrame, table: Table, dimension: DataFrame
) -> DataFrame:
    dimension_counts = dimension.groupBy(table.key).agg(count("*").alias("matches"))
    key_counts = (
        fact.groupBy(table.key).count().join(dimension_counts, table.key, "left")
    )
    fact_count = col("count")
    is_null_key = col(table.key).isNull()
    is_orphan = ~is_null_key & col("matches").isNull()
    return key_counts.agg(
        lit(table.name).alias("table_name"),
        F.sum(fact_count).alias("fact_rows"),
        F.sum(when(is_null_key, fact_count)).alias("null_keys"),
        F.sum(when(is_orphan, fact_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        F.sum(fact_count * col("matches")).alias("joined_rows"),
    ).fillna(0)


def _find_duplicate_keys(table: Table, dimension: DataFrame) -> DataFrame:
    conflicting_columns = [
        when(_has_conflicting_values(name), name)
        for name in sorted(table.columns)
        if name != table.key
    ]
    key_counts = dimension.groupBy(table.key).agg(
        count("*").alias("row_count"),
        concat_ws(",", *conflicting_columns).alias("differing"),
    )
    return key_counts.filter(col("row_count") > 1).select(
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("key_value"),
        "row_count",
        "differing",
    )


def _has_conflicting_values(column_name: str) -> Column:
    """Return an aggregate that is true if the group has multiple distinct values, or both nulls and non-nulls."""
    return (F.min(column_name) != F.max(column_name)) | count(column_name).between(
        1, count("*") - 1
    )
