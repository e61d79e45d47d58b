"""Streaming sink tables with exactly-once writes per micro-batch.

Each batch writes its own partition and depends only on the partitions of earlier batches. Writes are
therefore idempotent: a batch retried after a restart overwrites its first attempt with the same rows.

Tables that grow with event volume are also partitioned by ``day``, the UTC epoch day. A batch then reads only the
days it affects, regardless of how long the stream has run or how late its events are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.errors import CheckpointMismatchError
from playmart.schemas import Table
from playmart.warehouse import Warehouse

COMPACTION_INTERVAL = 50


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._table = table.numbered("batch_id")
        warehouse.create(self._table)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows. Only the latest batch can be retried; reusing an older ID would cause data loss."""
        if (
            latest_id := max(self._warehouse.part_numbers(self._table), default=0)
        ) > batch_id:
            raise CheckpointMismatchError(
                f"{self._table.name} holds batch {latest_id}, but the stream is at {batch_id}."
            )
        is_day_partitioned = "day" in self._table.folders
        self._warehouse.write_part(
            self._table,
            batch_id,
            df.hint("rebalance", "day") if is_day_partitioned else df,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        return self._warehouse.read_part(self._table, batch_id)

    def before(self, batch_id: int, days: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of the table before ``batch_id``, optionally filtered to ``days``."""
        return self._batches_before(batch_id, days).drop("batch_id")

    def _batches_before(self, batch_id: int, days: Collection[int] | None) -> DataFrame:
        df = self._warehouse.read_numbered(self._table).filter(
            col("batch_id") < batch_id
        )
        return df if days is None else df.filter(col("day").isin(list(days)))


class UpsertTable(AppendTable):
    """A table in which each batch upserts rows by key.

    A batch writes only its changed rows, to ``<name>_changes``; the table itself is a view of the latest row per
    key. To keep reads cheap, every ``compact_every`` batches are compacted into one. Tables partitioned by day are
    compacted per day and must include ``day`` in their keys; other tables are compacted in full.

    Args:
        live: A SQL predicate that a key's latest row must satisfy. A row that fails it is a tombstone for that key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        keys: Sequence[str],
        live: str = "true",
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(warehouse, table.named(f"{table.name}_changes"))
        self._keys = list(keys)
        self._compact_every = compact_every
        fields = ", ".join(
            name if name in keys else f"max_by({name}, batch_id) AS {name}"
            for name in table.columns
        )
        self._latest = f"SELECT * FROM (SELECT {fields} FROM {{changes}} GROUP BY {', '.join(keys)}) WHERE {live}"
        self.query = self._latest.format(changes=warehouse.full_name(self._table))
        warehouse.define_view(table, self.query)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if "day" in self._table.folders:
            self._write_folding_days(df, batch_id)
            return
        super().write(df, batch_id)
        if batch_id > 0 and batch_id % self._compact_every == 0:
            compacted_df = self.before(batch_id).withColumn(
                "batch_id", lit(batch_id - 1)
            )
            current_batch_df = self.written_by(batch_id).withColumn(
                "batch_id", lit(batch_id)
            )
            self._warehouse.replace_all(
                {self._table: compacted_df.unionByName(current_batch_df)}
            )

    def before(self, batch_id: int, days: Collection[int] | None = None) -> DataFrame:
        return self._warehouse.spark.sql(
            self._latest, changes=self._batches_before(batch_id, days)
        )

    def _write_folding_days(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, compacting each day that has ``compact_every`` earlier batches into a full snapshot.

        A later batch drops the superseded partitions oldest first, so an interruption cannot restore a deleted key.
        """
        batch_ids_by_day = defaultdict(list)
        for stored_batch_id, day in sorted(self._warehouse.partitions(self._table)):
            if stored_batch_id < batch_id:
                batch_ids_by_day[day].append(stored_batch_id)
        if days_to_compact := [
            day
            for day, batch_ids in batch_ids_by_day.items()
            if len(batch_ids) == self._compact_every
        ]:
            df = df.unionByName(
                self.before(batch_id, days_to_compact).join(df, self._keys, "left_anti")
            )
        super().write(df, batch_id)
        for day, batch_ids in batch_ids_by_day.items():
            if len(batch_ids) > self._compact_every:
                compacted_ids = batch_ids[: self._compact_every]
                self._warehouse.drop_partitions(
                    self._table, [(compacted_id, day) for compacted_id in compacted_ids]
                )
