"""Activity sessions from time slices, and gaps in running counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import with_previous

#: Sessions are first built within slices of this length, then joined at the borders.
SLICE = dt.timedelta(hours=1)


def sessions(events: DataFrame, gap: dt.timedelta, key: str = "customer_id", time: str = "timestamp", slice_length: dt.timedelta = SLICE) -> DataFrame:
    """(key, session_start, session_end, row_count): a row at least ``gap`` after the one before starts a new session.

    Rows are counted by key and time first.  A task then sees one key's times
    in one slice, however busy the key is.  To join the slices, it sees at most
    two rows for each: the sessions near the slice's borders.
    """
    width, pause = (int(x.total_seconds() * 1_000_000) for x in (slice_length, gap))
    times = (events.groupBy(key, F.unix_micros(time).alias("at")).agg(F.count("*").alias("rows"))
             .withColumn("slice", F.floor(F.col("at") / width)))

    def merged(parts: DataFrame, *within: str) -> DataFrame:
        """Parts (first, last, rows) that follow each other within the gap, put together."""
        order = Window.partitionBy(key, *within).orderBy("first")
        begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= pause, F.lit(True))
        return (parts.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(order))
                .groupBy(key, *within, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
                .drop("session"))

    parts = merged(times.select(key, "slice", F.col("at").alias("first"), F.col("at").alias("last"), "rows"), "slice")
    # A session may go on in another slice only if it comes within the gap of its slice's borders.
    open_ended = (F.col("first") - F.col("slice") * width < pause) | ((F.col("slice") + 1) * width - F.col("last") <= pause)
    whole = parts.where(~open_ended).drop("slice").unionByName(merged(parts.where(open_ended).drop("slice")))
    return whole.select(key, F.timestamp_micros("first").alias("session_start"), F.timestamp_micros(F.col("last") + pause).alias("session_end"),
                        F.col("rows").alias("row_count"))


def session_summary(events: DataFrame, gap: dt.timedelta, key: str = "customer_id", time: str = "timestamp") -> DataFrame:
    """Per key: number of sessions, their mean length in seconds and mean number of rows."""
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    return sessions(events, gap, key, time).groupBy(key).agg(
        F.count("*").alias("sessions"), (F.sum(length) / F.count("*") / 1_000_000).alias("mean_session_seconds"),
        (F.sum("row_count") / F.count("*")).alias("mean_payments"))


def counter_gaps(counted: DataFrame) -> DataFrame:
    """Runs of numbers that no row of (counter, timestamp) carries, between the smallest and the greatest one carried."""
    seen = counted.groupBy("counter").agg(F.min("timestamp").alias("time"))
    pairs = with_previous(seen, ["counter"], ["counter", "time"])
    return pairs.where(F.col("counter") > F.col("previous.counter") + 1).select(
        (F.col("previous.counter") + 1).alias("first_missing"), (F.col("counter") - 1).alias("last_missing"),
        (F.col("counter") - F.col("previous.counter") - 1).alias("missing_count"),
        F.col("previous.time").alias("time_before"), F.col("time").alias("time_after"))
