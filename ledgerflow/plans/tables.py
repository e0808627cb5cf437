"""Jobs that write tables: generators, keyed layouts, reports and table upkeep."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import aggregates as A
from ledgerflow.operators import generate as G
from ledgerflow.operators import reshape as RS
from ledgerflow.schemas import PAYMENT_ERROR, WAREHOUSE
from ledgerflow.session import work_path
from ledgerflow.sources import catalog, sinks
from ledgerflow.sources.tables import read_table, spread, table_path

log = logging.getLogger(__name__)

AS_OF = "2024-02-01T00:00:00"

# Column families of the bulk layouts and their retention in days (None: kept).
LAYOUT_FAMILIES = {"payment_header": None, "amount_info": None, "party_info": 180, "processing_info": 90,
                   "type_specific": None, "metadata": 30}


def bulk_payments_to_cells(spark, root):
    """Each nested payment flattened into wide-column cells under its payment id."""
    return RS.bulk_to_cells(read_table(spark, root, "bulk_payments"))


def payments_to_cells(spark, root):
    """Warehouse payments flattened to cells of the customer#time#type layout."""
    return RS.payments_to_cells(spread(read_table(spark, root, "payments")))


def write_layouts(spark: SparkSession, bulk: DataFrame, output: str) -> DataFrame:
    """Write one key-ordered cell table per layout under ``output``; return what was written.

    The layouts land in ``output/layout=<name>`` folders, each clustered and
    sorted by row key, with its column families listed beside the cells.
    """
    sinks.write_layouts(RS.bulk_layout_rows(bulk), output, bulk.count() * len(RS.BULK_LAYOUTS))
    catalog.ensure_families(spark, output, {layout: LAYOUT_FAMILIES for layout in RS.BULK_LAYOUTS})
    return spark.read.parquet(output).select("layout", "row_key", "payment_id").distinct()


def write_payment_layouts(spark, root, output=None):
    """One key-ordered copy of the nested payments per row-key layout."""
    output = output or work_path(spark, "payment-layouts")
    return write_layouts(spark, read_table(spark, root, "bulk_payments"), output)


def generate_bulk_payments(spark, root, n=None, customers=10_000, start="2024-03-01", end="2024-03-31", seed=42,
                           output=None):
    """Generate reproducible nested payments, write them and their five keyed layouts.

    ``n`` defaults to the row count of the existing nested payments table.
    The generation rate (rows per second) is logged.
    """
    output = output or work_path(spark, "generated-payments")
    if n is None:
        n = read_table(spark, root, "bulk_payments").count()
    began = time.monotonic()
    generated = G.nested_payments(spark, n, customers, start, end, seed)
    generated.write.mode("errorifexists").parquet(f"{output}/bulk_payments")
    elapsed = time.monotonic() - began
    log.info("generated %d payments in %.2f s (%.0f rows/s)", n, elapsed, n / elapsed if elapsed else float("inf"))
    table = spark.read.parquet(f"{output}/bulk_payments")
    write_layouts(spark, table, f"{output}/layouts")
    return table


def publish_payment_messages(spark, root, n=None, seed=42, as_of=AS_OF, output=None):
    """Generate canonical payment messages and write each as one JSON message to a message folder."""
    output = output or work_path(spark, "published-messages")
    if n is None:
        n = read_table(spark, root, "payment_messages").count()
    G.payment_messages(spark, n, seed, as_of).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).select("message_id", "data", "publish_time")


def publish_rail_messages(spark, root, n=None, seed=42, output=None):
    """Generate raw ACH, wire and RTP messages in equal shares and write them as messages."""
    output = output or work_path(spark, "published-rail-messages")
    if n is None:
        n = read_table(spark, root, "rail_messages").count()
    G.rail_messages(spark, n, seed).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).select("message_id", "data")


REPORT_COLUMNS = list(A.REPORT_HEADERS)


def export_latency_report(spark, root, output=None):
    """Write the latency report as CSV with a header, and read the written file back."""
    output = output or work_path(spark, "latency-report")
    report = A.latency_report(A.latency_stats(read_table(spark, root, "query_runs")))
    sinks.export_csv(report, output, A.REPORT_HEADERS)
    back = spark.read.option("header", True).option("inferSchema", False).csv(output)
    return back.select(*[F.col(f"`{A.REPORT_HEADERS[c]}`").alias(c) for c in REPORT_COLUMNS])


def ensure_payment_tables(spark, root, output=None):
    """Ensure the warehouse and error tables exist with the declared columns, and list them.

    The warehouse is the ``payments`` table under ``root`` (an existing table
    lacking its derived ``event_date`` partition column is accepted); the
    error table lives under ``output`` and is created empty when missing.
    A table whose columns differ fails the job with the table and column
    named.  Nothing is ever dropped.  Column families that the keyed layouts
    below ``output`` lack are added to their listing.
    """
    output = output or work_path(spark, "payment-tables")
    catalog.ensure_table(spark, "payments", table_path(root, "payments"), WAREHOUSE, ["event_date"],
                         ignore_missing=["event_date"])
    catalog.ensure_table(spark, "payment_errors", f"{output}/payment_errors", PAYMENT_ERROR)
    catalog.ensure_families(spark, f"{output}/layouts", {layout: LAYOUT_FAMILIES for layout in RS.BULK_LAYOUTS})
    rows = catalog.describe("payments", WAREHOUSE, ["event_date"]) + catalog.describe("payment_errors", PAYMENT_ERROR)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType()), T.StructField("nullable", T.BooleanType()),
                           T.StructField("is_partition", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
