"""Path lists: configuration that maps each table column to a JSON path in the source record."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from playmart.errors import PathListError
from playmart.schemas import Table
from playmart.sources.files import read_one_file

# The object keys and array indexes from the root of a record to a value.
JsonPath = tuple[str | int, ...]

# One step of a path: .key, ['key'], ["key"] or [index].
_STEP_PATTERN = re.compile(
    r"""\.([^.\[]+)|\['([^']*)'\]|\["([^"]*)"\]|\[(?P<index>[0-9]+)\]"""
)


def paths_from_column_names(table: Table) -> list[JsonPath]:
    """Map each column to the top-level JSON key with exactly the same name."""
    return [(name,) for name in table.columns]


def read_path_list(spark: SparkSession, path_file: str, table: Table) -> list[JsonPath]:
    """Read a file of the form ``{"jsonpaths": [...]}``, which must contain one path per column of ``table``."""
    try:
        raw_paths = json.loads(read_one_file(spark, path_file))["jsonpaths"]
    except (TypeError, KeyError, ValueError) as error:
        raise PathListError(
            f'{path_file} is missing, or is not a JSON object with a "jsonpaths" list.'
        ) from error
    if not isinstance(raw_paths, list) or len(raw_paths) != len(table.columns):
        raise PathListError(
            f"{path_file} must list exactly {len(table.columns)} paths for {table.name}."
        )
    return [parse_json_path(raw_path) for raw_path in raw_paths]


def parse_json_path(text: str) -> JsonPath:
    """Parse a path such as ``$.who['user id'][0]`` into its keys and array indexes."""
    if not isinstance(text, str) or not re.fullmatch(
        rf"\$(?:{_STEP_PATTERN.pattern})+", text
    ):
        raise PathListError(f"Not a valid JSON path: {text!r}")
    return tuple(
        int(step["index"]) if step["index"] else step[step.lastindex]
        for step in _STEP_PATTERN.finditer(text)
    )


def to_spark_path(path: JsonPath) -> str:
    """Format a path in the syntax used by Spark's JSON functions."""
    return "$" + "".join(_to_spark_step(step) for step in path)


def _to_spark_step(step: str | int) -> str:
    if isinstance(step, int):
        return f"[{step}]"
    if re.fullmatch(r"\w[^.\[]*", step):
        return f".{step}"
    return f'["{step}"]' if "'" in step else f"['{step}']"
