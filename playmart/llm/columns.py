"""Column expressions for documents, and helpers to pass input columns through an operator unchanged."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    translate,
    xxhash64,
)


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a non-null key that distinguishes documents with null or duplicate ids. It sorts by id, nulls last."""
    key = struct(col(id_column).isNull(), id_column, xxhash64(text_column))
    # Cast to nullable fields to match the materialized schema, so a join on the key can reuse an earlier shuffle.
    return key.cast(
        f"struct<no_id: boolean, id: {docs.select(id_column).dtypes[0][1]}, text_hash: bigint>"
    )


def sanitize_text(text_column: str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so results do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a 64-bit hash to the range [0, 1), preserving order."""
    return shiftright(hash_value, 12) / 2**52 + 0.5


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions with the given working columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``packed`` and append the results, replacing columns of the same name."""
    passthrough_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    columns = {name: col("row")[name] for name in passthrough_names} | results
    return df.select(*(column.alias(name) for name, column in columns.items()))
