"""Questions over typed warehouse payments.

Each function takes the payments DataFrame and returns the qualifying rows.
Predicates are plain comparisons on typed columns, so they reach the
Parquet reader as pushed filters and prune row groups (and ``event_date``
partitions when the warehouse is partitioned).  Comparisons are exact and
case-sensitive: 'cust000001' and 'CUST000001 ' are other customers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import money, times
from ledgerflow.functions.keys import join_parts, time_part_text
from ledgerflow.schemas import PAYMENT_COLUMNS

PROBLEM_STATUSES = ["FAILED", "PENDING_LONG", "FRAUD_SUSPECT"]


def for_customer(df: DataFrame, customer: str) -> DataFrame:
    """Everything stored for one customer."""
    return df.where(F.col("customer_id") == F.lit(customer))


def on_days(df: DataFrame, first, last) -> DataFrame:
    """On a warehouse partitioned by ``event_date``, only the day folders from ``first`` to ``last``; else all rows.

    This narrows what is read and goes with an exact condition on ``timestamp``.
    """
    if "event_date" not in df.columns:
        return df
    return df.where(F.col("event_date").between(F.lit(times.day(first)), F.lit(times.day(last))))


def in_days(df: DataFrame, first, last) -> DataFrame:
    """Rows from ``first`` 00:00:00 up to the day after ``last`` (both days included)."""
    return on_days(df, first, last).where(times.in_days(F.col("timestamp"), first, last))


def in_lookback(df: DataFrame, as_of, lookback: dt.timedelta) -> DataFrame:
    """Rows from ``as_of - lookback`` through ``as_of``."""
    end = times.utc(as_of)
    return on_days(df, end - lookback, end).where(F.col("timestamp").between(F.lit(end - lookback), F.lit(end)))


def customer_day_type(df: DataFrame, customer: str, day, payment_type: str) -> DataFrame:
    return in_days(for_customer(df, customer).where(F.col("payment_type") == payment_type), day, day)


def customer_date_range(df: DataFrame, customer: str, first, last) -> DataFrame:
    return in_days(for_customer(df, customer), first, last)


def customer_type_range(df: DataFrame, customer: str, payment_type: str, first, last) -> DataFrame:
    """One customer's payments of one type over days, with the key parts as columns."""
    rows = in_days(for_customer(df, customer).where(F.col("payment_type") == payment_type), first, last)
    return rows.select(
        join_parts(F.col("customer_id"), time_part_text(F.col("timestamp")), F.col("payment_type")).alias("row_key"),
        "customer_id",
        F.to_date("timestamp").alias("event_date"),
        "payment_type", "transaction_id", "amount", "currency", "status", "timestamp")


def lookup_transactions(df: DataFrame, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Rows whose transaction_id is one of ``ids``; a repeated id does not repeat rows.

    ``ids`` may be a list or a one-column DataFrame.  A DataFrame of ids is
    applied as a left-semi join, which never multiplies rows; a list becomes
    an ``IN`` predicate pushed to the scan.
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("transaction_id"))
        return df.join(keys, "transaction_id", "left_semi")
    return df.where(F.col("transaction_id").isin(list(dict.fromkeys(ids))))


def active_customers(df: DataFrame, day) -> DataFrame:
    """Distinct paying customers of one day, each with the day's count of them."""
    ids = in_days(df, day, day).select("customer_id").distinct()
    # The count is a scalar subquery: computed once, then attached as a value.
    return ids.withColumn("active_customers", ids.agg(F.count("*")).scalar())


def type_volume(df: DataFrame, payment_type: str, first, last) -> DataFrame:
    """Number of payments of one type over days; one row even when nothing matches."""
    rows = in_days(df.where(F.col("payment_type") == payment_type), first, last)
    return rows.agg(F.count("*").alias("payment_count")).select(
        F.lit(payment_type).alias("payment_type"), "payment_count")


def relative_range(df: DataFrame, period: str, as_of) -> DataFrame:
    """``last_7_days`` (the date of as_of and the seven before) or ``month_to_date``."""
    d = times.day(times.utc(as_of))
    if period == "last_7_days":
        first = d - dt.timedelta(days=7)
    elif period == "month_to_date":
        first = d.replace(day=1)
    else:
        raise ValueError(f"unknown period {period!r}: use 'last_7_days' or 'month_to_date'")
    return in_days(df, first, d)


def amount_band(df: DataFrame, high: float = 10000, micro_low: float = 0, micro_high: float = 10) -> DataFrame:
    """High-value (from ``high``) or micro (``micro_low`` to ``micro_high``) payments."""
    amount = F.col("amount")
    band = (F.when(amount >= F.lit(float(high)), F.lit("high_value"))
            .when(amount.between(float(micro_low), float(micro_high)), F.lit("micro")))
    return (df.where((amount >= F.lit(float(high))) | amount.between(float(micro_low), float(micro_high)))
            .select("transaction_id", "customer_id", "amount", "currency", "timestamp", "status",
                    band.alias("band")))


def customer_high_value(df: DataFrame, customer: str, minimum: float, as_of, days: int = 30) -> DataFrame:
    return in_lookback(for_customer(df, customer), as_of, dt.timedelta(days=days)).where(F.col("amount") >= F.lit(float(minimum)))


def failed_of_type(df: DataFrame, payment_type: str) -> DataFrame:
    return df.where((F.col("payment_type") == payment_type) & (F.col("status") == "FAILED"))


def latest_status(df: DataFrame, customer: str) -> DataFrame:
    """Each of a customer's payments with its latest status.

    The newest row wins; among rows with the same newest time, the greatest
    status in binary order.  Partial aggregation keeps one struct per
    payment on the map side, so a payment with many rows costs nothing extra.
    """
    rows = for_customer(df, customer)
    newest = F.max(F.struct("timestamp", "status"))
    return (rows.groupBy("transaction_id")
            .agg(newest.alias("n"), F.count("*").alias("row_count"))
            .select("transaction_id", F.col("n.timestamp").alias("latest_timestamp"),
                    F.col("n.status").alias("status"), "row_count"))


def daily_totals(df: DataFrame, day) -> DataFrame:
    """One day's count and exact total per payment type and currency."""
    return (in_days(df, day, day).groupBy("payment_type", "currency")
            .agg(F.count("*").alias("payment_count"),
                 F.sum(money.cents_exact(F.col("amount"))).cast(money.MONEY).alias("total_amount")))


def month_of_type(df: DataFrame, month: str, payment_type: str) -> DataFrame:
    year, mon = (int(x) for x in month.split("-"))
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + mon // 12, mon % 12 + 1, 1)
    rows = in_days(df.where(F.col("payment_type") == payment_type), first, nxt - dt.timedelta(days=1))
    return rows.select("transaction_id", "amount", "status", "timestamp")


def repeat_customers(df: DataFrame, day) -> DataFrame:
    """Customers with more than one distinct payment on a day."""
    return (in_days(df, day, day).groupBy("customer_id")
            .agg(F.count_distinct("transaction_id").alias("payment_count"))
            .where(F.col("payment_count") > 1))


def with_id_prefix(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Rows whose transaction_id starts with any prefix (each row once)."""
    if not prefixes:
        return df.limit(0)
    cond = None
    for p in dict.fromkeys(prefixes):
        c = F.col("transaction_id").startswith(p)
        cond = c if cond is None else cond | c
    return df.where(cond)


def recent_large(df: DataFrame, minimum: float, as_of, lookback: dt.timedelta) -> DataFrame:
    return in_lookback(df, as_of, lookback).where(F.col("amount") >= F.lit(float(minimum)))


def high_value_of_type(df: DataFrame, payment_type: str, minimum: float) -> DataFrame:
    return df.where((F.col("payment_type") == payment_type) & (F.col("amount") >= F.lit(float(minimum))))


def high_value_or_status(df: DataFrame, minimum: float, status: str) -> DataFrame:
    return df.where((F.col("amount") >= F.lit(float(minimum))) | (F.col("status") == status))


def of_types(df: DataFrame, types: Sequence[str]) -> DataFrame:
    return df.where(F.col("payment_type").isin(list(types)))


def problem_payments(df: DataFrame, statuses: Sequence[str] = tuple(PROBLEM_STATUSES)) -> DataFrame:
    return df.where(F.col("status").isin(list(statuses)))


def _mask(df: DataFrame, keep_all, always: Sequence[str]) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name in always:
            cols.append(F.col(f.name))
        else:
            cols.append(F.when(keep_all, F.col(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def detail_by_amount(df: DataFrame, minimum: float = 10000) -> DataFrame:
    """Every column of high-value rows; only id, amount, status and type otherwise."""
    keep = F.coalesce(F.col("amount") >= F.lit(float(minimum)), F.lit(False))
    return _mask(df.select(*PAYMENT_COLUMNS), keep, ["transaction_id", "amount", "status", "payment_type"])


def detail_by_status(df: DataFrame) -> DataFrame:
    """Failures show their error; other rows show status and type."""
    failed = F.coalesce(F.col("status") == "FAILED", F.lit(False))
    return df.select(
        "transaction_id", "amount",
        F.when(~failed, F.col("status")).alias("status"),
        F.when(~failed, F.col("payment_type")).alias("payment_type"),
        F.when(failed, F.col("error_message")).alias("error_message"))


def detail_by_tier(df: DataFrame) -> DataFrame:
    """Every column for premium customers' rows; id, amount, status, type and time otherwise.

    A row is premium when its metadata is a strict JSON object whose
    ``tier`` is the string PREMIUM_CUSTOMER; the metadata is parsed once.
    """
    from ledgerflow.functions import json as js
    parsed = js.with_json(df.select(*PAYMENT_COLUMNS), "metadata", "_md_")
    parsed = js.with_fields(parsed, "_md_json", ["tier"], "_mt_")
    premium = F.coalesce(js.Fields("_mt_").string("tier") == F.lit("PREMIUM_CUSTOMER"), F.lit(False))
    flagged = js.materialize(parsed, _premium=premium)
    return _mask(flagged.select(*PAYMENT_COLUMNS, "_premium"), F.col("_premium"),
                 ["transaction_id", "amount", "status", "payment_type", "timestamp"]).drop("_premium")


def processing_delay(df: DataFrame, as_of) -> DataFrame:
    """Milliseconds from each payment's event time to the processing time."""
    return df.select("transaction_id", "timestamp",
                     times.millis_between(F.col("timestamp"), times.ts_lit(as_of)).alias("processing_delay_ms"))


def amount_metrics(df: DataFrame) -> DataFrame:
    a = F.col("amount")
    return df.select("transaction_id", "amount",
                     money.amount_category(a).alias("amount_category"),
                     money.amount_cents(a).alias("amount_cents"),
                     money.is_high_value(a).alias("is_high_value"))


def account_analysis(df: DataFrame) -> DataFrame:
    s, r = F.col("sender_account"), F.col("receiver_account")
    return df.select("transaction_id", "sender_account", "receiver_account",
                     money.accounts_match(s, r).alias("accounts_match"),
                     money.first3(s).alias("account_prefix"),
                     money.is_internal(s, r).alias("is_internal"))


def build_row_keys(df: DataFrame, pattern: Sequence[str] = ("customer_id", "timestamp", "payment_type")) -> DataFrame:
    """Join the named parts with '#'; a null part makes the key null."""
    known = {"customer_id": F.col("customer_id"), "timestamp": time_part_text(F.col("timestamp")),
             "payment_type": F.col("payment_type"), "transaction_id": F.col("transaction_id")}
    unknown = [p for p in pattern if p not in known]
    if unknown:
        raise ValueError(f"unknown row key part(s) {unknown}; known parts are {sorted(known)}")
    return df.select("transaction_id", join_parts(*[known[p] for p in pattern]).alias("row_key"))


def current_payments(df: DataFrame) -> DataFrame:
    """One row per payment: its newest row (latest timestamp, then greatest status, then the other columns).

    The warehouse keeps every streaming insert, so a payment can appear as
    exact repeats and as later rows with a final status.  A max over a struct
    ordered by (timestamp, status, ...) is combined on the map side.
    """
    order = ["timestamp", "status"] + [c for c in PAYMENT_COLUMNS if c not in ("transaction_id", "timestamp", "status")]
    newest = F.max(F.struct(*[F.col(c) for c in order]))
    latest = df.groupBy("transaction_id").agg(newest.alias("n"), F.count("*").alias("stored_rows"))
    return latest.select("transaction_id", *[F.col(f"n.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "transaction_id"],
                         "stored_rows").select(*PAYMENT_COLUMNS, "stored_rows")


def duplicate_inserts(df: DataFrame) -> DataFrame:
    """Payments stored more than once: row count, exact repeats, distinct times and statuses."""
    per_row = df.groupBy(*PAYMENT_COLUMNS).agg(F.count("*").alias("_copies"))
    return (per_row.groupBy("transaction_id")
            .agg(F.sum("_copies").cast("long").alias("stored_rows"),
                 F.sum(F.col("_copies") - 1).cast("long").alias("exact_repeats"),
                 F.count_distinct("timestamp").alias("distinct_times"),
                 F.count_distinct("status").alias("distinct_statuses"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("stored_rows") > 1))


def customer_daily_velocity(df: DataFrame) -> DataFrame:
    """Per customer and UTC day: payments, exact total, largest amount, distinct receivers and failures."""
    return (df.groupBy("customer_id", F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("payment_rows"),
                 F.count_distinct("transaction_id").alias("payments"),
                 F.sum(money.cents_exact(F.col("amount"))).cast(money.MONEY).alias("total_amount"),
                 F.max("amount").alias("max_amount"),
                 F.count_distinct("receiver_account").alias("receivers"),
                 F.count_if(F.col("status") == "FAILED").alias("failed_rows")))
