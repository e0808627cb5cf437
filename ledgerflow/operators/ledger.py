"""What the warehouse's rows say about accounts and about each payment's course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.operators.ordered import beside, in_ranges, sum_so_far

#: Statuses of payments whose money has moved.
SETTLED = ("COMPLETED", "PROCESSED")


def account_positions(payments: DataFrame, settled=SETTLED) -> DataFrame:
    """Money out, money in and running balance per account, currency and UTC day, from each payment's newest row."""
    newest = F.max(F.struct("timestamp", "status", "amount", "currency", "sender_account", "receiver_account"))
    moved = payments.groupBy("transaction_id").agg(newest.alias("p")).select("p.*").where(F.col("status").isin(*settled))
    cents, none = money.cents_exact(F.col("amount")), F.lit(0).cast(money.MONEY)
    sides = F.array(F.struct(F.col("sender_account").alias("account"), cents.alias("paid"), none.alias("received")),
                    F.struct(F.col("receiver_account").alias("account"), none.alias("paid"), cents.alias("received")))
    days = (moved.select("currency", F.to_date("timestamp").alias("day"), F.inline(sides))
            .groupBy("account", "currency", "day").agg(*[F.sum(c).cast(money.MONEY).alias(c) for c in ("paid", "received")]))
    # A task sees one row for each day of an account, however busy it is.
    upto = Window.partitionBy("account", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("paid")).over(upto).cast(money.MONEY))


def status_periods(payments: DataFrame) -> DataFrame:
    """Each payment's successive statuses with the time from which, and up to which, they held.

    Rows are taken by time, then status.  The last period's end is null.
    """
    seen = payments.select("transaction_id", "timestamp", "status").distinct()
    rows = beside(in_ranges(seen, ["transaction_id", "timestamp", "status"]), ["transaction_id", "status"], "before")
    begins = ~F.struct("transaction_id", "status").eqNullSafe(F.col("before"))
    periods = beside(rows.where(begins).drop("before"), ["transaction_id", "timestamp"], "next", ahead=True)
    valid_to = F.when(F.col("next.transaction_id").eqNullSafe(F.col("transaction_id")), F.col("next.timestamp"))
    return sum_so_far(periods.withColumn("valid_to", valid_to), ["transaction_id"], out="period").select(
        "transaction_id", "period", "status", F.col("timestamp").alias("valid_from"), "valid_to")
