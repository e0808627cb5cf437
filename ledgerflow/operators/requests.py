"""Answering a table of customer lookup requests against the warehouse.

Many lookups become one join.  A request's time range is cut into nested
blocks of days: single days at its ends, ever longer blocks towards its
middle, so that thousands of years take a few dozen rows.  The blocks find the
days on which the customer paid at all, and how often; only payments of those
days are read against the request.  Matches are counted before they are listed,
so that the list can leave the join as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import times
from ledgerflow.session import stored

QUERY_TYPES = ["by_customer", "by_date"]
#: Days in a block, from single days to 718 years: each block holds eight of the next shorter ones.
FAN = 8
WIDTHS = [FAN ** k for k in range(7)]


def covering_blocks(first: Column, end: Column) -> Column:
    """Blocks (width, number) that together hold exactly the days from ``first`` to before ``end``, counted from the epoch."""
    def run(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))

    def of_width(width: Column) -> Column:
        start, stop = F.ceil(first / width), F.floor(end / width)
        # Longer blocks, if any fit in, leave fewer than FAN blocks of this width on each side.
        inner_start, inner_stop = F.ceil(first / width / FAN) * FAN, F.floor(end / width / FAN) * FAN
        longer = (inner_start < inner_stop) & (width < WIDTHS[-1])
        numbers = F.concat(run(start, F.when(longer, inner_start).otherwise(stop)), run(F.when(longer, inner_stop).otherwise(stop), stop))
        return F.transform(numbers, lambda n: F.struct(width.alias("width"), n.alias("number")))

    return F.flatten(F.transform(F.lit(WIDTHS).cast("array<bigint>"), of_width))


def paid_days(asked: DataFrame, payments: DataFrame) -> DataFrame:
    """Each request of ``asked`` (customer_id, _first, _end: days since the epoch) with every day (``_day``) on which its customer paid.

    A day comes once for each payment type (``_type``), with its number of payments (``_paid``).
    """
    days = (payments.join(asked.select("customer_id").distinct(), "customer_id", "left_semi")
            .groupBy("customer_id", "_day", F.col("payment_type").alias("_type")).agg(F.count("*").alias("_paid")))
    own = F.array(*[F.struct(F.lit(w).cast("long").alias("width"), F.floor(F.col("_day") / w).alias("number")) for w in WIDTHS])
    blocks = asked.select("*", F.inline(covering_blocks(F.col("_first"), F.col("_end"))))
    return blocks.join(days.select("*", F.inline(own)), ["customer_id", "width", "number"]).drop("width", "number", "_first", "_end")


def asked_payments(days: DataFrame, payments: DataFrame) -> DataFrame:
    """The payments of each request's days and types that lie in its time range."""
    return (days.withColumnRenamed("_day", "_on").join(payments, ["customer_id"])
            .where((F.col("_on") == F.col("_day")) & F.col("_type").eqNullSafe(F.col("payment_type"))
                   & (F.col("timestamp") >= F.col("_start")) & (F.col("timestamp") < F.col("_stop"))))


def match_counts(days: DataFrame, payments: DataFrame) -> DataFrame:
    """Each request's number of matching payments, if any: whole days are added up, and only boundary days are read."""
    opens = F.timestamp_seconds(F.col("_day") * 86400)
    whole = (F.col("_start") <= opens) & (F.col("_stop") >= opens + F.expr("INTERVAL 24 HOURS"))
    parts = asked_payments(days.where(~whole), payments).select("request_id", F.lit(1).cast("long").alias("_paid"))
    return days.where(whole).select("request_id", "_paid").unionByName(parts).groupBy("request_id").agg(F.sum("_paid").alias("match_count"))


def answer(requests: DataFrame, payments: DataFrame) -> DataFrame:
    start = times.parse_key_time(F.col("start_date"))
    end = times.parse_key_time(F.col("end_date"))
    valid = F.coalesce(start.isNotNull() & end.isNotNull() & F.col("query_type").isin(QUERY_TYPES), F.lit(False))
    req = requests.select("request_id", "customer_id", F.array_distinct("transaction_types").alias("_types"),
                          start.alias("_start"), end.alias("_end"), valid.alias("valid"))
    good = req.where("valid")
    pay = payments.select("customer_id", "transaction_id", "payment_type", "amount", "timestamp",
                          F.unix_date(F.to_date("timestamp")).cast("long").alias("_day"))
    last = F.unix_date(F.to_date(F.col("_end") - F.expr("INTERVAL 1 MICROSECOND"))).cast("long")
    asked = good.where(F.col("_end") > F.col("_start")).select(
        "request_id", "customer_id", "_types", "_start", F.col("_end").alias("_stop"),
        F.unix_date(F.to_date("_start")).cast("long").alias("_first"), (last + 1).alias("_end"))
    types_ok = (F.col("_types").isNull() | (F.size("_types") == 0)
                | F.coalesce(F.array_contains("_types", F.col("_type")), F.lit(False)))
    # Several parts of the result read the days and the counts, so they are found once.
    days = stored(paid_days(asked, pay).where(types_ok).drop("_types"), "asked-days")
    counts = stored(match_counts(days, pay), "match-counts")
    # Counts join the requests' days: the matches, which can far outnumber the payments, are never moved.
    matched = asked_payments(days.join(counts, "request_id"), pay).select(
        "request_id", F.lit(True).alias("valid"), "match_count", "transaction_id", "payment_type", "amount", "timestamp")
    empty = good.join(counts, "request_id", "left_anti").select(
        "request_id", F.lit(True).alias("valid"), F.lit(0).cast("long").alias("match_count"),
        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("string").alias("payment_type"),
        F.lit(None).cast("double").alias("amount"), F.lit(None).cast("timestamp").alias("timestamp"))
    invalid = req.where(~F.col("valid")).select(
        "request_id", F.lit(False).alias("valid"), F.lit(None).cast("long").alias("match_count"),
        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("string").alias("payment_type"),
        F.lit(None).cast("double").alias("amount"), F.lit(None).cast("timestamp").alias("timestamp"))
    return matched.unionByName(empty).unionByName(invalid)
