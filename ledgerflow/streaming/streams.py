"""Streaming operators over message and payment streams.

All of them are ordinary DataFrame transformations that also run on batch
input; the streaming forms add watermarks that bound their state.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import aggregates as A


def seconds(delta: dt.timedelta | int | float) -> str:
    s = delta.total_seconds() if isinstance(delta, dt.timedelta) else float(delta)
    return f"{int(s * 1_000_000)} microseconds"


def deduplicate(messages: DataFrame) -> DataFrame:
    """One row per message_id.

    A stream remembers every id it has passed on.  Forgetting ids behind a
    watermark would also drop first deliveries that come late, in whatever
    order a backlog is read.
    """
    return messages.dropDuplicates(["message_id"])


def tumbling_counts(df: DataFrame, size: dt.timedelta, time_col: str, name: str,
                    delay: dt.timedelta | None = None) -> DataFrame:
    """Row count per fixed window [start, start + size), aligned to the epoch."""
    if df.isStreaming and delay is not None:
        df = df.withWatermark(time_col, seconds(delay))
    w = F.window(time_col, seconds(size))
    return df.groupBy(w.alias("w")).agg(F.count("*").alias(name)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name)


def sliding_mean(df: DataFrame, size: dt.timedelta, slide: dt.timedelta, value: str = "amount",
                 time_col: str = "timestamp") -> DataFrame:
    """Row count and mean per sliding window; each row falls in size/slide windows."""
    w = F.window(time_col, seconds(size), seconds(slide))
    return df.groupBy(w.alias("w")).agg(F.count("*").alias("row_count"), F.avg(value).alias("mean_amount")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "mean_amount")


def session_counts(df: DataFrame, gap: dt.timedelta, key: str = "customer_id",
                   time_col: str = "timestamp") -> DataFrame:
    """Rows per activity session; rows exactly one gap apart start a new session.

    Spark merges events whose distance equals the session gap, so the window
    is given the gap less one microsecond, and one microsecond is added back
    to the reported end (last event plus gap).
    """
    inner = seconds(gap.total_seconds() - 1e-6) if isinstance(gap, dt.timedelta) else seconds(gap - 1e-6)
    s = F.session_window(time_col, inner)
    return df.groupBy(key, s.alias("s")).agg(F.count("*").alias("row_count")).select(
        key, F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "row_count")


def _micros(delta: dt.timedelta) -> int:
    return delta // dt.timedelta(microseconds=1)


def _pane(size: dt.timedelta, step: dt.timedelta) -> int:
    """Microseconds of the longest pane of which every window and every step holds a whole number."""
    return math.gcd(_micros(size), _micros(step))


def monitor_panes(payments: DataFrame, size: dt.timedelta, step: dt.timedelta, delay: dt.timedelta | None = None) -> DataFrame:
    """What the fifteen monitoring measures need of each pane of payment time, in a form that can be merged.

    A payment enters one pane, however many windows overlap there.
    """
    df = payments
    if df.isStreaming and delay is not None:
        df = df.withWatermark("timestamp", seconds(delay))
    w = F.window("timestamp", f"{_pane(size, step)} microseconds")
    return A.monitor_inputs(df).groupBy(w.alias("w")).agg(*A.monitor_parts()).select(F.col("w.start").alias("pane_start"), *A.MONITOR_PARTS)


def monitor_windows(panes: DataFrame, size: dt.timedelta, step: dt.timedelta) -> DataFrame:
    """The fifteen monitoring measures per sliding window, merged from its panes."""
    stride, at = F.lit(_micros(step)), F.unix_micros("pane_start")
    # The windows that hold a pane start at multiples of the step, at most one window length before the pane's end.
    first = F.ceil((at + _pane(size, step) - _micros(size)) / stride).cast("long") * stride
    windows = panes.select("*", F.explode(F.sequence(first, F.floor(at / stride).cast("long") * stride, stride)).alias("_start"))
    return (windows.groupBy(F.timestamp_micros("_start").alias("window_start")).agg(*A.merged_monitor_measures())
            .select("window_start", *A.MONITOR_COLUMNS))


def latest_per_key(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From update-mode batch outputs (with ``batch_id``), each key's newest row."""
    values = [c for c in results.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values]))
    return results.groupBy(*keys).agg(newest.alias("_n")).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in values])
