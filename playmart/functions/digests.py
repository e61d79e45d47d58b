"""Compact hash keys for comparing wide rows for equality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, octet_length, sha2, unhex

# Types whose distinct values remain distinct when cast to string.
_LOSSLESS_STRING_TYPES = {
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp_ntz",
}


def row_hash_keys(column_types: Mapping[str, str]) -> list[Column]:
    """Return grouping keys: a SHA-256 of the columns that cast losslessly to string, plus the remaining columns.

    Each value is prefixed with its byte length, so nulls and embedded separators cannot cause collisions.
    """
    encoded_columns = [
        _length_prefixed_string(name, data_type)
        for name, data_type in column_types.items()
        if data_type in _LOSSLESS_STRING_TYPES
    ]
    unhashed_columns = [
        col(name)
        for name, data_type in column_types.items()
        if data_type not in _LOSSLESS_STRING_TYPES
    ]
    return [
        unhex(sha2(concat_ws(",", *encoded_columns), 256)).alias("_digest"),
        *unhashed_columns,
    ]


def _length_prefixed_string(name: str, data_type: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal values get the same hash.
    text = (col(name) + 0.0 if data_type == "double" else col(name)).cast("string")
    return concat_ws(":", octet_length(text), text)
