"""A live chart of each day's most played songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.functions.timeparts import utc_date
from playmart.operators.ranking import top_per_group
from playmart.schemas import Table
from playmart.streaming.runner import StreamRun
from playmart.streaming.tables import UpsertTable
from playmart.warehouse import Warehouse

DAILY_CHARTS = Table(
    "daily_charts",
    {
        "play_date": "date",
        "position": "int",
        "artist": "string",
        "song": "string",
        "plays": "bigint",
    },
)


def start_daily_charts(
    warehouse: Warehouse, events: DataFrame, run: StreamRun, size: int = 10
) -> StreamingQuery:
    """Maintain ``daily_charts``, updating a day's ranking whenever late plays arrive for it.

    The state store holds a play count per song and day. Counts only increase, so only songs already in the
    chart and songs whose count changed in the batch need to be ranked.
    """
    charts_table = UpsertTable(warehouse, DAILY_CHARTS, ["play_date", "position"])

    def process_batch(updated_counts_df: DataFrame, batch_id: int) -> None:
        existing_df = charts_table.before(batch_id)
        candidates_df = updated_counts_df.unionByName(existing_df.drop("position"))
        candidates_df = candidates_df.groupBy("play_date", *SONG_KEY).agg(
            F.max("plays").alias("plays")
        )
        ranked_df = top_per_group(
            candidates_df, ["play_date"], [desc("plays"), *SONG_KEY], size
        )
        charts_table.write(
            ranked_df.join(existing_df, existing_df.columns, "left_anti"), batch_id
        )

    plays_df = events.filter(all_not_null(*SONG_KEY, "ts"))
    counts_df = plays_df.groupBy(utc_date("ts").alias("play_date"), *SONG_KEY).agg(
        count("*").alias("plays")
    )
    return run.start(counts_df, process_batch, mode="update")
