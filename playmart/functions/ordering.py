"""Sort keys for selecting a row with ``min`` or ``max``, which, unlike a window, pre-aggregate before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nulls_last(*columns: str) -> Column:
    """Return a struct of the given columns that sorts field by field, with nulls last."""
    return expr(
        f"struct({', '.join(f'`{name}` IS NULL AS `no_{name}`, `{name}`' for name in columns)})"
    )
