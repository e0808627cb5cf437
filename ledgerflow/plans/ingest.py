"""End-to-end ingest jobs: raw message streams into the warehouse, state and error tables.

Every job reads its message table as a stream with a declared envelope,
drops redelivered copies under a watermark, and writes through
``foreachBatch``: each batch is persisted once, and every sink it feeds
overwrites only that batch's partitions, so a retried batch writes nothing
twice.  Progress is checkpointed, so a restart neither loses nor repeats
rows.  A job returns the final warehouse table; ``output`` (a folder) keeps
the warehouse, ``errors``, and any other tables side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import times
from ledgerflow.operators import messages as M
from ledgerflow.operators import rails as RL
from ledgerflow.operators.reshape import storage_fanout
from ledgerflow.session import work_path
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import MAX_FILES_PER_TRIGGER, read_stream
from ledgerflow.streaming import runner
from ledgerflow.streaming import streams as S

AS_OF = "2024-02-01T00:00:00"
REPLAY = {"availableNow": True}


def _error_rows(rejected: DataFrame, as_of) -> DataFrame:
    return M._error_rows(rejected, F.col("_reason"), as_of)


def _split_and_write(batch: DataFrame, batch_id: int, out: str, as_of) -> DataFrame:
    """Write accepted rows to the warehouse and rejects to errors; return the accepted rows."""
    batch = batch.persist()
    accepted = batch.where(F.col("_reason").isNull())
    sinks.append_payments(accepted, f"{out}/payments", batch_id)
    sinks.append_errors(_error_rows(batch.where(F.col("_reason").isNotNull()), as_of), f"{out}/payment_errors",
                        batch_id)
    return accepted


def _counter_query(stream: DataFrame, size: dt.timedelta, out: str, checkpoint: str, trigger: dict):
    """Start the windowed count of accepted messages (update mode, one row per changed window)."""
    counts = S.tumbling_counts(stream, size, "publish_time", "message_count")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_rows(batch, out, batch_id)

    return runner.start(counts, checkpoint, foreach_batch=write, output_mode="update", trigger=trigger)


def ingest_validated_payments(spark, root, output=None, trigger=None,
                              max_files=MAX_FILES_PER_TRIGGER,
                              count_window=dt.timedelta(seconds=30), early_every=dt.timedelta(seconds=5)):
    """Validate raw payment messages into the day-partitioned warehouse; rejects go to errors.

    A second query counts accepted messages per 30-second window of publish
    time, firing early results every 5 seconds when run live.
    """
    out = output or work_path(spark, "validated-ingest")
    trig = trigger or REPLAY
    messages = S.deduplicate(read_stream(spark, root, "payment_messages", max_files))
    keyed = M.validated_checked(messages)
    as_of = dt.datetime.now(dt.timezone.utc)

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            _split_and_write(batch, batch_id, out, as_of)
        finally:
            batch.unpersist()

    counted = S.deduplicate(read_stream(spark, root, "payment_messages", max_files))
    accepted = M.validated_checked(counted).where(F.col("_reason").isNull())
    live = {"processingTime": f"{int(early_every.total_seconds())} seconds"}
    # Both queries run side by side; a replay waits for both to finish, a live job runs on.
    queries = [runner.start(keyed, f"{out}/_checkpoints/warehouse", foreach_batch=write, trigger=trig),
               _counter_query(accepted, count_window, f"{out}/window_counts", f"{out}/_checkpoints/counts",
                              live if "processingTime" in trig else trig)]
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return sinks.read_warehouse(spark, f"{out}/payments")


def ingest_enriched_payments(spark, root, as_of=AS_OF, output=None, trigger=None,
                             max_files=MAX_FILES_PER_TRIGGER):
    """Enrich raw payment messages and append them to the warehouse; rejects go to errors."""
    out = output or work_path(spark, "enriched-ingest")
    messages = S.deduplicate(read_stream(spark, root, "payment_messages", max_files))
    checked = M.direct_checked(messages, as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            _split_and_write(batch, batch_id, out, as_of)
        finally:
            batch.unpersist()

    runner.run(checked, f"{out}/_checkpoints/warehouse", foreach_batch=write, trigger=trigger or REPLAY)
    return sinks.read_warehouse(spark, f"{out}/payments")


def ingest_fanout_payments(spark, root, as_of=AS_OF, environment="development", output=None,
                           max_files=MAX_FILES_PER_TRIGGER,
                           trigger=None, count_window=dt.timedelta(seconds=10)):
    """One enriched stream feeding the warehouse, the keyed state cells and a windowed counter.

    Each micro-batch is enriched once and persisted; from it the batch
    appends warehouse rows, new versions of the state cells (newest-wins on
    read) and its own count per 10-second window of publish time under
    ``window_counts`` (a window's total is the sum over batches).  A retried
    batch overwrites exactly what it wrote before.
    """
    out = output or work_path(spark, "fanout-ingest")
    messages = S.deduplicate(read_stream(spark, root, "payment_messages", max_files))
    checked = M.consolidated_checked(messages, as_of, environment)
    as_of_ts = times.utc(as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only plain columns are persisted: the warehouse fields, the state cells and the flags.
        rows = M.fanout_rows(batch).persist()
        try:
            sinks.append_payments(rows.where(F.col("_reason").isNull()), f"{out}/payments", batch_id)
            sinks.append_errors(_error_rows(rows.where(F.col("_reason").isNotNull()), as_of),
                                f"{out}/payment_errors", batch_id)
            cells = rows.where(F.col("_key").isNotNull()).select(F.col("_key").alias("row_key"), F.inline("_cells"))
            sinks.upsert_cells(cells.where(F.col("value").isNotNull()), f"{out}/payment_state", "payment_state",
                               as_of_ts, batch_id)
            counts = rows.where(F.col("_enriched")).groupBy(
                F.window("publish_time", S.seconds(count_window)).alias("w")).agg(F.count("*").alias("n"))
            sinks.append_rows(counts.select(F.col("w.start").alias("window_start"), "n"),
                              f"{out}/window_counts", batch_id)
        finally:
            rows.unpersist()

    runner.run(checked, f"{out}/_checkpoints/fanout", foreach_batch=write, trigger=trigger or REPLAY)
    return sinks.read_warehouse(spark, f"{out}/payments")


def ingest_rail_messages(spark, root, as_of=AS_OF, output=None, trigger=None,
                         max_files=MAX_FILES_PER_TRIGGER):
    """Normalise raw rail messages into warehouse rows and five keyed copies; rejects go to errors."""
    out = output or work_path(spark, "rail-ingest")
    messages = S.deduplicate(read_stream(spark, root, "rail_messages", max_files))
    checked = RL.normalised_checked(messages, as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            accepted = _split_and_write(batch, batch_id, out, as_of)
            sinks.append_rows(storage_fanout(accepted.drop("_reason", "_raw")), f"{out}/payment_copies",
                              batch_id, ["layout"])
        finally:
            batch.unpersist()

    runner.run(checked, f"{out}/_checkpoints/rails", foreach_batch=write, trigger=trigger or REPLAY)
    return sinks.read_warehouse(spark, f"{out}/payments")
