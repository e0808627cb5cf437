"""Streaming jobs over the message and payment tables.

Each job reads its table as a stream, keeps its state in a checkpoint under
the shared working folder, and returns the final result once everything
available has been read.  Aggregations run in update mode into a
``foreachBatch`` sink that writes each batch's changed rows under its batch
id; the final table is each key's row from the newest batch.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerflow.operators.activity import sessions
from ledgerflow.schemas import TABLE_SCHEMAS
from ledgerflow.session import work_path
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import MAX_FILES_PER_TRIGGER, read_stream, read_table
from ledgerflow.streaming import runner
from ledgerflow.streaming import streams as S

REPLAY = {"availableNow": True}
#: Partitions of a state that holds only the windows still open.
STATE_PARTITIONS = 4


def _updates_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_rows(batch, path, batch_id)
    return write


def _run_update(spark: SparkSession, stream: DataFrame, name: str, keys: list[str], trigger=None) -> DataFrame:
    base = work_path(spark, name)
    out = f"{base}/results"
    runner.run(stream, f"{base}/checkpoint", foreach_batch=_updates_to(out), output_mode="update",
               trigger=trigger or REPLAY)
    written = T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])
    return S.latest_per_key(spark.read.schema(written).parquet(out), keys)


def deduplicate_messages(spark, root, max_files=MAX_FILES_PER_TRIGGER, output=None):
    """The raw message stream with redelivered copies dropped, also across restarts.

    A copy repeats its original's publish time, so the table of messages
    written so far, in folders by publish day, tells whether a message is new:
    each batch reads only the ids of the days that it touches.  No id has to be
    remembered for long, and a first delivery is kept however late it comes.
    """
    base = output or work_path(spark, "deduplicated-messages")
    columns = ["message_id", "data", "attributes", "publish_time"]
    written = T.StructType([*TABLE_SCHEMAS["payment_messages"].fields, T.StructField("publish_day", T.DateType()), T.StructField("batch_id", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*columns).dropDuplicates(["message_id"]).withColumn("publish_day", F.to_date("publish_time"))
        if batch_id:
            # A batch that is tried again ignores what it wrote itself.
            earlier = spark.read.schema(written).parquet(f"{base}/messages").where(F.col("batch_id") < batch_id)
            fresh = fresh.join(earlier.select("publish_day", "message_id"), ["publish_day", "message_id"], "left_anti").select(*columns, "publish_day")
        sinks.append_rows(fresh, f"{base}/messages", batch_id, ["publish_day"])

    runner.run(read_stream(spark, root, "payment_messages", max_files), f"{base}/checkpoint", foreach_batch=write, trigger=REPLAY)
    return spark.read.schema(written).parquet(f"{base}/messages").select(*columns)


def tumbling_count(spark, root, size=dt.timedelta(seconds=10), delay=None, max_files=MAX_FILES_PER_TRIGGER):
    """Messages per fixed window of publish time, redeliveries included.

    A redelivery repeats its original publish time, however late it comes,
    so by default no window is ever closed: the state is one count per
    window, bounded by the time span, not the data volume.  ``delay`` sets a
    watermark that bounds it further and drops rows later than that.
    """
    stream = S.tumbling_counts(read_stream(spark, root, "payment_messages", max_files), size, "publish_time",
                               "message_count", delay)
    return _run_update(spark, stream, "tumbling-count", ["window_start"]).select(
        "window_start", "window_end", "message_count")


def running_count(spark, root, max_files=MAX_FILES_PER_TRIGGER):
    """A running count per payment type over the payment stream, kept current."""
    stream = read_stream(spark, root, "payments", max_files).groupBy("payment_type").agg(F.count("*").alias("payment_count"))
    return _run_update(spark, stream, "running-count", ["payment_type"])


def live_monitor(spark, root, size=dt.timedelta(seconds=60), step=dt.timedelta(seconds=5),
                 delay=None, max_files=MAX_FILES_PER_TRIGGER):
    """The fifteen monitoring measures per 60-second window refreshed every 5 seconds, merged from panes of 5 seconds.

    No row is dropped, however late it comes, unless ``delay`` sets a watermark
    that lets a live job forget old windows.
    """
    stream = S.monitor_panes(read_stream(spark, root, "payments", max_files), size, step, delay)
    return S.monitor_windows(_run_update(spark, stream, "live-monitor", ["pane_start"]), size, step)


def sliding_mean(spark, root, size=dt.timedelta(seconds=60), slide=dt.timedelta(seconds=30)):
    """Mean amount over sliding windows of payment time."""
    return S.sliding_mean(read_table(spark, root, "payments"), size, slide)


def session_count(spark, root, gap=dt.timedelta(seconds=30)):
    """Payments per activity session of each customer, put together from slices of time."""
    return sessions(read_table(spark, root, "payments"), gap)


def close_on_watermark(spark, root, size=dt.timedelta(minutes=10), delay=dt.timedelta(minutes=5)):
    """Per-window payment counts emitted once the watermark passes each window's end.

    Append mode emits a window only when it is final; rows arriving after
    the watermark passed their window are dropped.  Windows still open when
    the input ends are not emitted.  The watermark moves on after every file,
    and the state is one count per open window, so a few partitions hold it.
    """
    base = work_path(spark, "closed-windows")
    stream = S.tumbling_counts(read_stream(spark, root, "payments", max_files_per_trigger=1), size, "timestamp",
                               "row_count", delay)
    runner.run(stream, f"{base}/checkpoint", path=f"{base}/windows", state_partitions=STATE_PARTITIONS)
    return spark.read.parquet(f"{base}/windows")


def early_panes_by_time(spark, root, size=dt.timedelta(seconds=30), every=None,
                        max_files=MAX_FILES_PER_TRIGGER):
    """Per window, a pane at each processing-time firing holding only the rows new since the last one.

    Each micro-batch is one firing; its rows are counted per window and written
    as that firing's pane.  With ``every``, such as five seconds, the job runs
    live and fires that often; without it, it reads what is there and ends.
    """
    base = work_path(spark, "early-panes-time")
    stream = read_stream(spark, root, "payment_messages", max_files)
    out = f"{base}/panes"

    def fire(batch: DataFrame, batch_id: int) -> None:
        w = F.window("publish_time", S.seconds(size))
        panes = batch.groupBy(w.alias("w")).agg(F.count("*").alias("pane_count")).select(
            F.col("w.start").alias("window_start"), F.lit(int(batch_id)).alias("firing"), "pane_count")
        sinks.append_rows(panes, out, batch_id)

    trigger = REPLAY if every is None else {"processingTime": f"{int(every.total_seconds() * 1000)} milliseconds"}
    runner.run(stream, f"{base}/checkpoint", foreach_batch=fire, trigger=trigger)
    return spark.read.schema("window_start timestamp, firing int, pane_count long").parquet(out)


PANE_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                            T.StructField("pane_index", T.IntegerType()),
                            T.StructField("pane_count", T.LongType()),
                            T.StructField("is_final", T.BooleanType())])
PANE_STATE = T.StructType([T.StructField("count", T.LongType()), T.StructField("emitted", T.IntegerType())])


def count_panes(n: int, size_us: int | None):
    """The per-window state function: emit full panes early, and the last pane at the watermark if ``size_us`` is given."""

    def step(key, batches, state):
        (window_start,) = key
        if size_us is not None and state.hasTimedOut:
            count, emitted = state.get
            state.remove()
            yield pd.DataFrame({"window_start": [window_start], "pane_index": [emitted + 1],
                                "pane_count": [count - emitted * n], "is_final": [True]})
            return
        count, emitted = state.get if state.exists else (0, 0)
        for pdf in batches:
            count += len(pdf)
        rows = []
        # A pane is emitted once a later row proves it is not the window's last.
        while count > (emitted + 1) * n:
            emitted += 1
            rows.append((window_start, emitted, n, False))
        state.update((count, emitted))
        if size_us is not None:
            end_ms = int(pd.Timestamp(window_start).timestamp() * 1000) + size_us // 1000
            state.setTimeoutTimestamp(end_ms)
        if rows:
            yield pd.DataFrame(rows, columns=["window_start", "pane_index", "pane_count", "is_final"])

    return step


def early_panes_by_count(spark, root, size=dt.timedelta(seconds=60), n=10, delay=None,
                         max_files=MAX_FILES_PER_TRIGGER):
    """Per window, a pane of every n messages and a final pane with the remainder.

    Panes are cut by a stateful operator keyed by window: full panes leave as
    soon as the window holds more rows.  Windows still open when a bounded
    replay ends are closed from the input's window counts, so no row is lost,
    however late it comes.  A live job may set ``delay``: then the final pane
    leaves when the watermark passes the window's end, and later rows are dropped.
    """
    base = work_path(spark, "early-panes-count")
    size_us = int(size.total_seconds() * 1_000_000)
    messages = read_stream(spark, root, "payment_messages", max_files)
    stream = ((messages if delay is None else messages.withWatermark("publish_time", S.seconds(delay)))
              .select(F.window("publish_time", S.seconds(size)).start.alias("window_start"), "publish_time"))
    panes = stream.groupBy("window_start").applyInPandasWithState(
        count_panes(n, None if delay is None else size_us), PANE_SCHEMA, PANE_STATE, "append",
        GroupStateTimeout.NoTimeout if delay is None else GroupStateTimeout.EventTimeTimeout)
    runner.run(panes, f"{base}/checkpoint", path=f"{base}/panes")
    emitted = spark.read.schema(PANE_SCHEMA).parquet(f"{base}/panes")
    totals = (read_table(spark, root, "payment_messages")
              .groupBy(F.window("publish_time", S.seconds(size)).start.alias("window_start"))
              .agg(F.count("*").alias("total")))
    done = emitted.groupBy("window_start").agg(F.max("pane_index").alias("last"),
                                               F.max(F.col("is_final").cast("int")).alias("closed"))
    tail = (totals.join(done, "window_start", "left")
            .where(F.coalesce(F.col("closed"), F.lit(0)) == 0)
            .select("window_start", "total", F.coalesce("last", F.lit(0)).alias("last")))
    final = tail.select("window_start", (F.col("last") + 1).cast("int").alias("pane_index"),
                        (F.col("total") - F.col("last") * n).alias("pane_count"), F.lit(True).alias("is_final"))
    return emitted.unionByName(final)
