"""Writers: the day-partitioned warehouse, the error table, keyed layouts and reports.

Streaming writes go through ``foreachBatch``.  Each micro-batch writes only
its own ``batch_id`` partitions with dynamic partition overwrite, so a
batch that is retried after a failure replaces its own earlier output
instead of adding to it; nothing else in the folder is touched.  One-off
writers refuse to write into an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import PAYMENT_COLUMNS, PAYMENT_ERROR, REQUIRED_PAYMENT_COLUMNS, WAREHOUSE

ERROR_COLUMNS = [f.name for f in PAYMENT_ERROR.fields]


def warehouse_rows(df: DataFrame) -> DataFrame:
    """The eleven payment columns plus ``event_date``, the UTC day of ``timestamp``."""
    return df.select(*PAYMENT_COLUMNS, F.to_date("timestamp").alias("event_date"))


def split_required(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column, and error rows for the others."""
    ok = F.lit(True)
    for c in REQUIRED_PAYMENT_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    good = df.where(ok)
    bad = df.where(~ok).select(
        F.lit("missing_required").alias("error_type"),
        F.lit("a required payment column is null").alias("error_message"),
        F.to_json(F.struct(*PAYMENT_COLUMNS)).alias("raw_data"),
        F.current_timestamp().alias("timestamp"))
    return good, bad


def _write_batch(df: DataFrame, path: str, batch_id: int | None, partition_by: Sequence[str]) -> None:
    parts = list(partition_by)
    if batch_id is not None:
        df = df.withColumn("batch_id", F.lit(int(batch_id)))
        parts.append("batch_id")
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    if parts:
        writer = writer.partitionBy(*parts).mode("overwrite" if batch_id is not None else "append")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def append_payments(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append warehouse rows partitioned by ``event_date`` (per batch when streaming)."""
    _write_batch(warehouse_rows(df).hint("rebalance", "event_date"), path, batch_id, ["event_date"])


def append_errors(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append rejects in the four-column error-table shape."""
    _write_batch(df.select(*ERROR_COLUMNS), path, batch_id, [])


def append_rows(df: DataFrame, path: str, batch_id: int | None = None, partition_by: Sequence[str] = ()) -> None:
    _write_batch(df, path, batch_id, partition_by)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse table written by ``append_payments``."""
    schema = T.StructType(WAREHOUSE.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(path).select(*PAYMENT_COLUMNS, "event_date")


def read_errors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ERROR_COLUMNS)


#: Stored rows that one task takes apart and sorts: about a million cells, in a few hundred megabytes.
STORED_ROWS_PER_TASK = 100_000


def write_layouts(rows: DataFrame, path: str, count: int) -> None:
    """Write the ``count`` stored rows (layout, row_key, cells, ...) of every layout in one pass, one folder per layout.

    A single range shuffle on (layout, row_key) clusters each layout's keys
    into ordered files; ``partitionBy("layout")`` puts them in
    ``layout=<name>`` folders.  Rows travel whole: their cells are only taken
    apart, and put in order, where they are written.  They are many times
    larger then, so the number of tasks follows the number of rows.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // STORED_ROWS_PER_TASK))
    ranged = rows.repartitionByRange(tasks, "layout", "row_key")
    (ranged.select(*[c for c in rows.columns if c != "cells"], F.inline("cells"))
     .sortWithinPartitions("layout", "row_key", "family", "qualifier")
     .write.mode("errorifexists").partitionBy("layout").parquet(path))


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write a report as one CSV folder with a header line (UTF-8, quoted only when needed)."""
    out = df
    if headers:
        out = df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])
    out.repartition(1).write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def as_messages(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Each record as one message: ``message_id`` and its UTF-8 JSON ``data`` (nulls kept)."""
    payload = F.encode(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), "UTF-8")
    ident = F.col(id_column).cast("string") if id_column else F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    return df.select(ident.alias("message_id"), payload.alias("data"))


def write_messages(df: DataFrame, path: str, id_column: str | None = None, batch_id: int | None = None) -> None:
    """Write each record as one JSON message to a message folder (readable as a stream)."""
    _write_batch(as_messages(df, id_column), path, batch_id, [])


def upsert_cells(cells: DataFrame, path: str, table_name: str, ts, batch_id: int) -> None:
    """Write cells as new versions: reading newest-wins then shows the latest write per column.

    ``write_id`` orders versions: the batch id in the high bits, a per-row id
    below, so later batches always win ties on ``ts``.  The row ids leave room
    for 512 tasks, hence the limit on those that write.
    """
    versioned = cells.coalesce(512).select(
        (F.lit(int(batch_id)) * F.lit(1 << 42) + F.monotonically_increasing_id()).alias("write_id"),
        F.lit(table_name).alias("table_name"), "row_key", "family", "qualifier", "value",
        F.lit(ts).cast("timestamp").alias("ts"))
    _write_batch(versioned, path, batch_id, [])
