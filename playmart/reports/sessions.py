"""Reports on session time intervals: summaries, concurrency and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playmart.functions.events import SESSION_KEY, is_play, all_not_null, track_seconds
from playmart.functions.ordering import nulls_last
from playmart.functions.timeparts import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    truncated_div,
)
from playmart.operators.ordered import SlicedWindow
from playmart.scratch import materialize


def session_spans(logs: DataFrame) -> DataFrame:
    """Return each session's first and last event timestamps as ``start_ts`` and ``end_ts``."""
    sessions = logs.filter(all_not_null(*SESSION_KEY, "ts")).groupBy(*SESSION_KEY)
    return sessions.agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))


def summarize_sessions(logs: DataFrame) -> DataFrame:
    """Return each session's time range, counts, and entry and exit pages, after dropping exact duplicate events."""
    sort_key = nulls_last("ts", "item_in_session", "page")
    return (
        logs.filter(all_not_null(*SESSION_KEY, "ts"))
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_distinct("artist").alias("artists"),
            F.sum(track_seconds()).alias("track_seconds"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def daily_peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return each UTC day's active session count, peak concurrency, and the first millisecond of that peak.

    Sessions are split at midnight, then emit +1 at their start and -1 just after their end. The
    running sum of these deltas, computed in one-minute slices, is the number of concurrent sessions.
    """
    days = explode(sequence(floor_div("start_ts", DAY_MS), floor_div("end_ts", DAY_MS)))
    day_start = col("day") * DAY_MS
    start_event = struct(
        greatest("start_ts", day_start).alias("ts"), lit(1).alias("change")
    )
    end_event = struct(
        least(col("end_ts") + 1, day_start + DAY_MS).alias("ts"),
        lit(-1).alias("change"),
    )
    changes = (
        session_spans(logs)
        .withColumn("day", days)
        .select("day", inline(array(start_event, end_event)))
        .groupBy("day", "ts")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    concurrency = SlicedWindow(
        ["day"], ["ts"], floor_div("ts", MINUTE_MS)
    ).with_running_sums(changes, open=col("change"))
    first_peak = F.min(struct((-col("open")).alias("rank"), "ts"))
    return concurrency.groupBy(
        date_from_unix_date(col("day").cast("int")).alias("activity_date")
    ).agg(
        F.sum("opened").alias("sessions"),
        F.max("open").alias("peak"),
        first_peak["ts"].alias("peak_ts"),
    )


def account_overlaps(logs: DataFrame) -> DataFrame:
    """Count each user's pairs of listening sessions that overlap in time but have different locations.

    A sweep line avoids generating pairs, so an account with a million sessions costs a sort rather than
    a quadratic self-join. It measures each session's overlap with all of the user's sessions and with
    those in the same location; the difference gives its conflicts.
    """
    sessions = logs.filter(
        all_not_null(*SESSION_KEY, "artist", "ts", "location")
    ).groupBy(*SESSION_KEY)
    sessions = sessions.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.min("location").alias("place"),
    )
    sessions = materialize(sessions.filter(col("start_ts") < col("end_ts")))

    all_locations = struct(lit(1).alias("sign"), lit("").alias("place"))
    same_location = struct(lit(-1).alias("sign"), "place")
    endpoints = _sweep_session_endpoints(
        sessions.withColumn("scope", explode(array(all_locations, same_location)))
    )
    conflicts = endpoints.groupBy(*SESSION_KEY, "place").agg(
        *(
            F.sum(col("scope.sign") * col(name)).alias(name)
            for name in ("partners", "shared_ms")
        )
    )
    return (
        conflicts.filter(col("partners") > 0)
        .groupBy("user_id")
        .agg(
            truncated_div(F.sum("partners"), 2).alias("conflicts"),
            count("*").alias("sessions"),
            count_distinct("place").alias("places"),
            truncated_div(F.sum("shared_ms"), 2).alias("overlap_ms"),
        )
    )


def _sweep_session_endpoints(sessions: DataFrame) -> DataFrame:
    """Return two rows per session and scope, whose ``partners`` and ``shared_ms`` sum to its overlap in that scope.

    A session's overlap count is the number of sessions opened before its end minus those closed by its
    start. Its overlap duration is the increase in cumulative session time between its start and end.
    Both include the session itself.
    """
    start_event = struct(col("start_ts").alias("ts"), lit(1).alias("change"))
    end_event = struct(col("end_ts").alias("ts"), lit(-1).alias("change"))
    endpoints = sessions.select(
        *SESSION_KEY, "place", "scope", inline(array(start_event, end_event))
    )
    change = col("change")
    ts = col("ts").cast("decimal(19, 0)")
    order_by = ["ts", "change", "session_id"]
    window = SlicedWindow(
        ["user_id", "scope"], order_by, floor_div("ts", HOUR_MS), bursts_of=endpoints
    )
    running_sums = window.with_running_sums(
        endpoints,
        opened=(change > 0).cast("int"),
        closed=(change < 0).cast("int"),
        signed_times=change * ts,
    )
    cumulative_ms = ts * (col("opened") - col("closed")) - col("signed_times")
    signed_count = when(change < 0, col("opened")).otherwise(-col("closed"))
    return running_sums.withColumns(
        {"partners": signed_count, "shared_ms": -change * cumulative_ms}
    )
