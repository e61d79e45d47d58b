"""Column profiling: null, empty and distinct counts, maximum byte length and value range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    inline,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from playmart.operators.layout import ensure_parallelism

# Struct field that holds each column type after unpivoting. Integers stay integers to keep distinct counts exact.
_CELL_FIELDS = {"string": "text", "int": "whole", "bigint": "whole", "double": "real"}
_FIELD_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics per string or numeric column in a single scan."""
    columns = df.dtypes
    unpivoted = ensure_parallelism(df).select(
        inline(array(*(_cell(i, *column) for i, column in enumerate(columns))))
    )
    value_counts = unpivoted.groupBy("position", *_FIELD_TYPES).count()

    numeric_value = coalesce(col("whole").cast("double"), "real")
    is_null = col("text").isNull() & numeric_value.isNull()
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(is_null, col("count"))),
        "distinct_count": count_if(~is_null),
        "empty_count": F.sum(when(col("text") == "", col("count"))),
    }
    min_max_exprs = {
        "max_bytes": F.max(octet_length("text")),
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }
    column_stats = value_counts.groupBy("position").agg(
        *(expr.alias(name) for name, expr in (count_exprs | min_max_exprs).items())
    )
    return (
        _column_list(df)
        .join(column_stats, "position", "left")
        .fillna(0, list(count_exprs))
        .withColumn("empty_count", when(col("kind") == "string", col("empty_count")))
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            *count_exprs,
            *min_max_exprs,
        )
    )


def _cell(position: int, column_name: str, dtype: str) -> Column:
    fields = [
        (col(column_name) if field == _CELL_FIELDS[dtype] else lit(None))
        .cast(field_type)
        .alias(field)
        for field, field_type in _FIELD_TYPES.items()
    ]
    return struct(lit(position).alias("position"), *fields)


def _column_list(df: DataFrame) -> DataFrame:
    """Return one row per column in the schema, so that empty tables are profiled too."""
    dtype_map = create_map(*(lit(text) for column in df.dtypes for text in column))
    single_row = df.sparkSession.range(1, numPartitions=1)
    return single_row.select(
        posexplode(dtype_map).alias("position", "column_name", "kind")
    )
