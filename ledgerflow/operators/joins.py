"""Joins between payments and customer profiles.

Profiles are a dimension table: far smaller than payments, but growing
with the business.  Spark's adaptive planner knows their size when it joins
them: it broadcasts them while they are small, and otherwise splits skewed
keys (one customer may own a large share of payments).
Where a result only needs per-customer figures, payments are aggregated
first and the join runs on the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import money, times

def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            missing: str = "Unknown") -> DataFrame:
    """Full outer grouping on ``key``: the left value (``missing`` when absent) and the sorted list of right values.

    The right side is grouped before the join, so the join sees one row per
    key on each side.
    """
    lists = right.groupBy(key).agg(F.array_sort(F.collect_list(right_value)).alias("_list"))
    joined = left.select(key, left_value).join(lists, key, "full_outer")
    return joined.select(key, F.coalesce(F.col(left_value).cast("string"), F.lit(missing)).alias(left_value),
                         F.coalesce("_list", F.array().cast(lists.schema["_list"].dataType)).alias(right_value))


def inner_join_first(left: DataFrame, right: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Inner join that keeps only the first right row per key in ``order``."""
    others = [c for c in right.columns if c != key]
    first = right.groupBy(key).agg(F.min(F.struct(*order, *[c for c in others if c not in order])).alias("_f"))
    return left.join(first.select(key, *[F.col(f"_f.{c}").alias(c) for c in others]), key)


def cogroup_names(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer grouping on customer_id: profile name ('Unknown' if none), sorted ids."""
    grouped = cogroup(profiles, payments.withColumnRenamed("transaction_id", "transaction_ids"),
                      "customer_id", "name", "transaction_ids")
    return grouped.select("customer_id", "name", "transaction_ids")


def first_payment(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Each profile joined to its first payment (earliest time, then smallest id)."""
    first = payments.groupBy("customer_id").agg(F.min(F.struct("timestamp", "transaction_id")).alias("f"))
    return profiles.select("customer_id", "tier").join(first, "customer_id").select(
        "customer_id", "tier", F.col("f.transaction_id").alias("transaction_id"), F.col("f.timestamp").alias("timestamp"))


def payment_types_per_profile(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Each profile with the sorted distinct payment types it used ([] when none)."""
    used = (payments.select("customer_id", "payment_type").distinct()
            .groupBy("customer_id").agg(F.array_sort(F.collect_list("payment_type")).alias("t")))
    return profiles.select("customer_id").join(used, "customer_id", "left").select(
        "customer_id", F.coalesce("t", F.array().cast("array<string>")).alias("payment_types"))


def enrich_with_profiles(payments: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Tier, region and type from the profile; a payment without a profile passes with nulls."""
    dim = profiles.select("customer_id", "tier", "region", "customer_type",
                          F.lit(times.utc(as_of)).alias("enriched_at"))
    return payments.join(dim, "customer_id", "left").select(
        "transaction_id", "customer_id", "amount", "timestamp", "tier", "region", "customer_type", "enriched_at")


def attach_total(df: DataFrame, name: str = "total_rows") -> DataFrame:
    """The global row count on every row, as a scalar subquery."""
    return df.withColumn(name, df.agg(F.count("*")).scalar())


def attach_group_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """Each row with its group's row count (aggregate, then join back)."""
    counts = df.groupBy(key).agg(F.count("*").alias(name))
    return df.join(counts, key, "left")


def related_count(df: DataFrame, key: str, ident: str, name: str = "related_count") -> DataFrame:
    """Rows sharing ``key`` with a different ``ident``: count per key minus count per (key, ident).

    Two aggregates replace the quadratic self-join.
    """
    per_key = df.groupBy(key).agg(F.count("*").alias("_k"))
    per_id = df.groupBy(key, ident).agg(F.count("*").alias("_i"))
    return (df.join(per_key, key, "left").join(per_id, [key, ident], "left")
            .withColumn(name, F.col("_k") - F.col("_i")).drop("_k", "_i"))


def tier_region_volume(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Volume by tier, region and currency; payments without a profile group under nulls.

    Payments are first reduced to one row per (customer, currency), so the
    join handles customers, not payments.
    """
    per_cust = payments.groupBy("customer_id", "currency").agg(
        F.count("*").alias("_rows"), F.sum(money.cents_exact(F.col("amount"))).alias("_amt"))
    dim = profiles.select("customer_id", "tier", "region")
    joined = per_cust.join(dim, "customer_id", "left")
    return joined.groupBy("tier", "region", "currency").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_amt").cast(money.MONEY).alias("total_amount"))


#: A key with more rows than this is spread over tasks.
MANY_ROWS = 100_000


def with_key_row(rows: DataFrame, per_key: DataFrame, key: str, count: str, deal: str) -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has each key of ``rows`` once and its number of rows in ``count``.

    No task gets all rows of a frequent key: such keys are few, so their
    columns are broadcast, and their rows are dealt out by ``deal``, a column
    of the key's type.
    """
    values = F.struct(*[c for c in per_key.columns if c != key])
    frequent = per_key.where(F.col(count) > MANY_ROWS).select(key, values.alias("_frequent"))
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_at", F.when(F.col("_frequent").isNull(), F.col(key)).otherwise(F.col(deal)))
    found = dealt.join(per_key.select(F.col(key).alias("_at"), values.alias("_own")), "_at", "left")
    return found.select(*rows.columns, F.coalesce("_frequent", "_own").alias("_found")).select(*rows.columns, "_found.*")
