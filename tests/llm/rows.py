"""Small DataFrames and synthetic text for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from playmart.plain_sql import load_plain_sql
from playmart.scratch import materialize

TEXT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "node",
    "draw",
    "words",
    "verdict",
    "score",
    "counts",
    "number",
    "part",
    "copies",
)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = TEXT_SCHEMA,
    files: int = 3,
) -> DataFrame:
    """Create a DataFrame from the rows, materialized across several files."""
    spark_schema = DataType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return materialize(
        spark.createDataFrame(arrow_table, spark_schema).repartition(files)
    )


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB against a data directory and return the rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(load_plain_sql(query_name)).fetchall()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
