"""Checks of stored payments against reference lists, profiles and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as js

PAYMENT_TYPES = ("CREDIT", "DEBIT", "WIRE", "ACH", "RTP", "CARD", "SEPA", "CHECK", "P2P")
CURRENCIES = ("USD", "EUR", "GBP", "JPY")
#: What no later row of a payment may change.
FIXED = ("payment_type", "customer_id", "amount", "currency", "sender_account", "receiver_account")


def failed_checks(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per check, how many rows fail it and how many payments they belong to; a row may fail several.

    Rows are summed up per payment first, which also shows contradictions:
    then its smallest and greatest combination of fixed columns differ.
    """
    known = profiles.select("customer_id", F.lit(True).alias("_known")).distinct()
    rows = js.with_json(payments.select("transaction_id", "metadata", *FIXED), "metadata", "_").join(known, "customer_id", "left")
    fails = {"unknown_customer": F.col("_known").isNull(),
             "unknown_type": ~F.coalesce(F.col("payment_type").isin(*PAYMENT_TYPES), F.lit(False)),
             "unknown_currency": ~F.coalesce(F.col("currency").isin(*CURRENCIES), F.lit(False)),
             "bad_metadata": F.col("_error").isNotNull()}
    fixed = F.struct(*FIXED)
    each = rows.groupBy("transaction_id").agg(
        *[F.count_if(failed).alias(name) for name, failed in fails.items()],
        F.when(~F.min(fixed).eqNullSafe(F.max(fixed)), F.count("*")).otherwise(0).alias("contradictory"))
    names = [*fails, "contradictory"]
    totals = each.agg(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.sum(n), F.lit(0)).alias("failed_rows"),
                                 F.count_if(F.col(n) > 0).alias("failed_payments")).alias(n) for n in names])
    return totals.select(F.inline(F.array(*names)))
