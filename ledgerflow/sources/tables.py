"""Reading the input tables.

Every table lives under one root folder as ``<root>/<name>.parquet`` (a
file or a folder of files).  Readers always declare the schema so that a
scan never samples files, and so that a stream reads with a fixed envelope.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLE_SCHEMAS
from ledgerflow.session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    prepare(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming read of one table: every file under its path is new input.

    The table path may be a single Parquet file or a folder of them; the
    stream watches the root folder and admits files of that table only.
    Each micro-batch takes at most ``max_files_per_trigger`` files, so a
    replay of a large backlog runs as a series of bounded batches.
    """
    prepare(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def from_records(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame from literal rows with a declared schema, or ``spark.range`` for an integer count."""
    if isinstance(rows, int):
        return spark.range(rows)
    return spark.createDataFrame(rows, schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over the cluster's cores when it has fewer splits.

    Parsing raw payloads is CPU-bound; a table stored as a few small files
    would otherwise be parsed by a few tasks.  A scan that already has as
    many splits as cores (any large table) is returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
