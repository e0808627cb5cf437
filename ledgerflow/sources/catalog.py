"""Path-based tables: create when missing, verify when present.

A table is a folder of Parquet files.  Its declared schema is checked by
column name and type (in any order); a missing table is created empty with
its partitioning.  Column families of cell tables are kept in a small
``_families`` listing next to the cells (Spark skips ``_``-prefixed folders
when it reads the cells).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T



class SchemaMismatch(ValueError):
    """An existing table's columns differ from the declared ones."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def compare(table: str, existing: T.StructType, declared: T.StructType, ignore: Sequence[str] = ()) -> None:
    """Raise ``SchemaMismatch`` naming the table and column when names or types differ."""
    have = {f.name: f.dataType for f in existing.fields if f.name not in ignore}
    want = {f.name: f.dataType for f in declared.fields if f.name not in ignore}
    for name, dtype in want.items():
        if name not in have:
            raise SchemaMismatch(f"table {table}: column {name} is missing")
        if have[name] != dtype:
            raise SchemaMismatch(f"table {table}: column {name} is {have[name].simpleString()}, "
                                 f"expected {dtype.simpleString()}")
    for name in have:
        if name not in want:
            raise SchemaMismatch(f"table {table}: column {name} is not declared")


def ensure_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), ignore_missing: Sequence[str] = ()) -> DataFrame:
    """Create the table at ``path`` when missing, or verify its columns; return it.

    ``ignore_missing`` names columns an existing table may lack, such as a
    partition column derived from another column.
    """
    if _exists(spark, path):
        existing = spark.read.parquet(path).schema
        lacking = [c for c in ignore_missing if c not in existing.fieldNames()]
        compare(table, existing, schema, ignore=lacking)
        return spark.read.parquet(path)
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def describe(table: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> list[tuple]:
    return [(table, f.name, f.dataType.simpleString(), f.nullable, f.name in partition_by) for f in schema.fields]


def ensure_families(spark: SparkSession, path: str, families: dict[str, dict[str, int | None]]) -> DataFrame:
    """Add missing column families to the listing of a set of cell tables.

    ``families`` maps each table to its families and retention days (None:
    kept).  Families already listed are kept as they are; extra families
    are allowed.  The listing is one small table ``<path>/_families``.
    Returns the complete listing.
    """
    listing = f"{path.rstrip('/')}/_families"
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("family", T.StringType()),
                           T.StructField("retention_days", T.IntegerType())])
    have = set()
    if _exists(spark, listing):
        have = {(r.table_name, r.family) for r in spark.read.schema(schema).parquet(listing).collect()}
    missing = [(t, f, d) for t, fams in families.items() for f, d in fams.items() if (t, f) not in have]
    if missing:
        spark.createDataFrame(missing, schema).write.mode("append").parquet(listing)
    return spark.read.schema(schema).parquet(listing)
