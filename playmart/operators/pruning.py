"""Data-skipping filters that limit an incremental job's reads to the days around its new rows."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions.timeparts import DAY_MS, floor_div

_MAX_RANGES = 32


def collect_epoch_days(
    df: DataFrame, ts_col: str, margin_ms: int = 0
) -> set[int | None]:
    """Collect the UTC epoch days within ``margin_ms`` (at most one day) of any millisecond timestamp in ``ts_col``.

    Includes None if any timestamp is null. Only distinct days reach the driver, so the date range bounds the size.
    """
    days = [
        floor_div(col(ts_col) + offset_ms, DAY_MS)
        for offset_ms in {-margin_ms, 0, margin_ms}
    ]
    return {day for row in df.select(*days).distinct().collect() for day in row}


def build_day_filter(days: set[int | None], ts_col: str) -> Column:
    """Build a predicate on the millisecond column ``ts_col`` that covers all of ``days``.

    It uses a few literal ranges so that Parquet statistics can skip files for other days. The ranges
    split at the widest gaps between days and span the remaining gaps, so extra days may match.
    """
    sorted_days = sorted(days - {None})
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted_days)
        if next_day > prev_day + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    starts = [*sorted_days[:1], *(next_day for _, next_day in widest_gaps)]
    ends = [*(prev_day for prev_day, _ in widest_gaps), *sorted_days[-1:]]
    predicates = [
        f"`{ts_col}` BETWEEN {start * DAY_MS}L AND {(end + 1) * DAY_MS - 1}L"
        for start, end in zip(starts, ends)
    ]
    if None in days:
        predicates.append(f"`{ts_col}` IS NULL")
    return expr(" OR ".join(predicates) or "false")
