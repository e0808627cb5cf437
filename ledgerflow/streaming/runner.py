"""Running streaming queries with checkpoints.

A job can run continuously (a processing-time trigger) or as a bounded
replay of everything available (``availableNow``), which processes the
input and stops.  Both keep their progress in a checkpoint, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"


def start(stream: DataFrame, checkpoint: str, *, foreach_batch: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, output_mode: str = "append", trigger: dict | None = None,
          name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query writing either through ``foreach_batch`` or to a Parquet folder.

    Each batch runs one task per state partition and reports on it, even if
    nothing changed there.  ``state_partitions`` suits their number to a small
    state; otherwise it is the session's number of shuffle partitions.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    if state_partitions is None:
        return writer.start()
    conf = stream.sparkSession.conf
    usual = conf.get(PARTITIONS)
    conf.set(PARTITIONS, str(state_partitions))
    try:
        # A query keeps the settings that it was started with.
        return writer.start()
    finally:
        conf.set(PARTITIONS, usual)


def run(stream: DataFrame, checkpoint: str, **kwargs) -> None:
    """Start a query and wait for it to finish (``availableNow`` by default)."""
    query = start(stream, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
