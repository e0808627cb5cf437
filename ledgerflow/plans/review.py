"""Reviews: accounts that payments connect, and messages that ingestion rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import with_key_row
from ledgerflow.session import prepare
from ledgerflow.sources.tables import read_table


def linked_accounts(spark: SparkSession, root: str, suspect: str = "FRAUD_SUSPECT") -> DataFrame:
    """Groups of accounts that payments connect, directly or through others, with their suspected fraud.

    ``group_id`` is the group's smallest account.
    """
    payments = read_table(prepare(spark), root, "payments")
    groups = connected_components(payments.select("sender_account", "receiver_account"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_accounts"))
    suspects = (payments.where(F.col("status") == suspect).join(groups, F.col("sender_account") == F.col("node"))
                .groupBy("component").agg(F.countDistinct("transaction_id").alias("suspects")))
    return (with_key_row(groups, sizes.join(suspects, "component", "left"), "component", "group_accounts", "node")
            .select(F.col("node").alias("account"), F.col("component").alias("group_id"), "group_accounts",
                    F.coalesce("suspects", F.lit(0)).cast("long").alias("suspect_payments")))


def error_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per ingest job, error type and UTC day, with how many different payloads they hold."""
    errors = prepare(spark).read.parquet(f"{root}/ingest_errors.parquet")
    return (errors.groupBy("job", "error_type", F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("rows"), F.countDistinct("raw_data").alias("messages"),
                 F.min("timestamp").alias("first_error"), F.max("timestamp").alias("last_error")))


ERROR_TABLE_SUMMARY_SQL = """
SELECT job, error_type, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS "rows",
       count(DISTINCT raw_data) AS messages, min("timestamp") AS first_error, max("timestamp") AS last_error
FROM ingest_errors GROUP BY ALL"""
