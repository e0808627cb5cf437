"""Aggregations: volumes, totals, monitoring measures and latency statistics.

All sums of money are exact: each amount is rounded half up to cents as a
decimal before summing.  Distinct counts are exact unless the function says
otherwise.  Aggregates are written so Spark can combine partially on the map
side (counts, sums, min/max of structs), which keeps a hot customer from
concentrating work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import json as js
from ledgerflow.functions import money, times
from ledgerflow.operators.payments import in_lookback
from ledgerflow.operators.ordered import exact_percentiles, running_sum


def payments_per_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.count("*").alias("payment_count"),
        F.sum(money.cents_exact(F.col("amount"))).cast(money.MONEY).alias("total_amount"))


def count_per_key(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def most_common(df: DataFrame, column: str, name: str = "occurrences") -> DataFrame:
    """The most frequent value; ties go to the smallest value in binary order."""
    counts = df.groupBy(column).agg(F.count("*").alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(column).asc()).limit(1)


def daily_payment_totals(df: DataFrame) -> DataFrame:
    return (df.withColumn("day", F.to_date("timestamp"))
            .groupBy("day", "payment_type", "currency")
            .agg(F.count("*").alias("row_count"),
                 F.count_distinct("transaction_id").alias("payments"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum(money.cents_exact(F.col("amount"))).cast(money.MONEY).alias("total_amount"),
                 F.count_if(F.col("status") == "FAILED").alias("failed_count")))


def approx_daily_active_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per day, and distinct customers estimated with HyperLogLog++."""
    return (df.withColumn("day", F.to_date("timestamp")).groupBy("day")
            .agg(F.count("*").alias("payment_rows"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def status_breakdown(df: DataFrame) -> DataFrame:
    """Completed, pending and failed shares among those three statuses only."""
    s = F.col("status")
    counts = df.agg(F.count_if(s == "COMPLETED").alias("c"), F.count_if(s == "PENDING").alias("p"),
                    F.count_if(s == "FAILED").alias("f"))
    considered = F.col("c") + F.col("p") + F.col("f")
    return counts.select(considered.alias("considered"),
                         (F.col("c") / considered * 100).alias("completed_pct"),
                         (F.col("p") / considered * 100).alias("pending_pct"),
                         (F.col("f") / considered * 100).alias("failed_pct")).where(F.col("considered") > 0)


def _sorted_list(col: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(col)), ",")


MONITOR_COLUMNS = ["total_records", "avg_amount", "min_amount", "max_amount", "unique_payment_types",
                   "unique_customers", "completed_count", "pending_count", "failed_count", "avg_processing_time",
                   "avg_retry_count", "payment_types", "currencies", "channels", "regions"]


def monitor_inputs(df: DataFrame) -> DataFrame:
    """Parse each row's metadata once and add the values the monitor reads from it."""
    df = js.with_json(df, "metadata", "_md_")
    df = js.with_fields(df, "_md_json", ["processing_time", "retry_count", "channel", "region"], "_mf_")
    f = js.Fields("_mf_")
    return js.materialize(df, _ptime=f.number("processing_time"),
                          _retry=F.when(f.is_integer("retry_count"), f.value("retry_count").try_cast("double")),
                          _channel=f.string("channel"), _region=f.string("region"))


#: Statuses that the monitor counts, and columns of which it wants the distinct values.
MONITORED_STATUSES = {"completed": "COMPLETED", "pending": "PENDING", "failed": "FAILED"}
MONITORED_VALUES = {"types": "payment_type", "customers": "customer_id", "currencies": "currency", "channels": "_channel", "regions": "_region"}
MONITOR_PARTS = ["rows", "amount_sum", "amount_min", "amount_max", *MONITORED_STATUSES, "time_sum", "time_rows", "retry_sum", "retry_rows",
                 *MONITORED_VALUES]


def monitor_parts() -> list[Column]:
    """Sums, extremes and sets over rows prepared by ``monitor_inputs``, from which the measures of any union of them follow."""
    return [F.count("*").alias("rows"), F.sum("amount").alias("amount_sum"), F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"),
            *[F.count_if(F.col("status") == s).alias(n) for n, s in MONITORED_STATUSES.items()],
            F.sum("_ptime").alias("time_sum"), F.count("_ptime").alias("time_rows"), F.sum("_retry").alias("retry_sum"), F.count("_retry").alias("retry_rows"),
            *[F.collect_set(c).alias(n) for n, c in MONITORED_VALUES.items()]]


def merged_monitor_measures() -> list[Column]:
    """The fifteen monitoring measures over groups of rows made with ``monitor_parts``."""
    def mean(total: str, rows: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(total), F.sum(rows)), F.lit(0.0))

    def values(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))

    return [F.sum("rows").alias("total_records"), mean("amount_sum", "rows").alias("avg_amount"),
            F.coalesce(F.min("amount_min"), F.lit(0.0)).alias("min_amount"), F.coalesce(F.max("amount_max"), F.lit(0.0)).alias("max_amount"),
            F.size(values("types")).cast("long").alias("unique_payment_types"), F.size(values("customers")).cast("long").alias("unique_customers"),
            *[F.sum(n).alias(f"{n}_count") for n in MONITORED_STATUSES],
            mean("time_sum", "time_rows").alias("avg_processing_time"), mean("retry_sum", "retry_rows").alias("avg_retry_count"),
            *[F.array_join(values(own), ",").alias(name) for own, name in (("types", "payment_types"), ("currencies", "currencies"),
                                                                         ("channels", "channels"), ("regions", "regions"))]]


def monitor_measures() -> list[Column]:
    """The fifteen monitoring aggregates over rows prepared by ``monitor_inputs``."""
    s = F.col("status")
    return [
        F.count("*").alias("total_records"),
        F.coalesce(F.avg("amount"), F.lit(0.0)).alias("avg_amount"),
        F.coalesce(F.min("amount"), F.lit(0.0)).alias("min_amount"),
        F.coalesce(F.max("amount"), F.lit(0.0)).alias("max_amount"),
        F.count_distinct("payment_type").alias("unique_payment_types"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(s == "COMPLETED").alias("completed_count"),
        F.count_if(s == "PENDING").alias("pending_count"),
        F.count_if(s == "FAILED").alias("failed_count"),
        F.coalesce(F.avg("_ptime"), F.lit(0.0)).alias("avg_processing_time"),
        F.coalesce(F.avg("_retry"), F.lit(0.0)).alias("avg_retry_count"),
        F.coalesce(_sorted_list(F.col("payment_type")), F.lit("")).alias("payment_types"),
        F.coalesce(_sorted_list(F.col("currency")), F.lit("")).alias("currencies"),
        F.coalesce(_sorted_list(F.col("_channel")), F.lit("")).alias("channels"),
        F.coalesce(_sorted_list(F.col("_region")), F.lit("")).alias("regions"),
    ]


def monitor_stats(df: DataFrame, as_of, lookback: dt.timedelta) -> DataFrame:
    """The fifteen measures over rows from ``as_of - lookback`` through ``as_of``."""
    return monitor_inputs(in_lookback(df, as_of, lookback)).agg(*monitor_measures())


def traffic_rate(df: DataFrame, as_of, lookback: dt.timedelta, step: dt.timedelta, polls: int) -> DataFrame:
    """Trailing count, rate and change at each of ``polls`` evenly spaced polls.

    The count at poll time t is #{x <= t} - #{x < t - lookback}.  Each row
    adds one to the first poll whose time reaches it and one to the first
    poll whose window start passes it; the two counts per poll are summed
    cumulatively over the poll grid.  Work is one pass over the rows plus a
    grid as long as the number of polls, whatever the look-back.
    """
    spark = df.sparkSession
    end_us = int(times.utc(as_of).timestamp() * 1_000_000)
    step_us = int(step.total_seconds() * 1_000_000)
    look_us = int(lookback.total_seconds() * 1_000_000)
    first_us = end_us - (polls - 1) * step_us
    rows = in_lookback(df, as_of, lookback + (polls - 1) * step).select(F.unix_micros("timestamp").alias("x"))
    # First poll k with t_k >= x, and first poll k with t_k - lookback > x.
    reach = F.greatest(-F.floor((F.lit(first_us) - F.col("x")) / F.lit(step_us)), F.lit(0)).cast("long")
    leave = F.greatest(F.floor((F.col("x") - F.lit(first_us) + F.lit(look_us)) / F.lit(step_us)) + 1,
                       F.lit(0)).cast("long")
    arrived = rows.groupBy(reach.alias("k")).agg(F.count("*").alias("_in"))
    left = rows.groupBy(leave.alias("k")).agg(F.count("*").alias("_out"))
    grid = spark.range(polls).withColumnRenamed("id", "k")
    per_poll = (grid.join(arrived, "k", "left").join(left, "k", "left")
                .select("k", F.coalesce("_in", F.lit(0)).alias("_in"), F.coalesce("_out", F.lit(0)).alias("_out")))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = per_poll.select("k", (F.sum("_in").over(upto) - F.sum("_out").over(upto)).cast("long")
                             .alias("trailing_count"))
    prev = F.lag("trailing_count").over(Window.orderBy("k"))
    return counts.select(
        F.timestamp_micros(F.lit(first_us) + F.col("k") * F.lit(step_us)).alias("poll_time"),
        "trailing_count",
        (F.col("trailing_count") / F.lit(lookback.total_seconds())).alias("per_second"),
        F.when(prev > 0, F.col("trailing_count") - prev).otherwise(F.lit(0)).cast("long").alias("change"))


def processing_rate(df: DataFrame) -> DataFrame:
    """Running processed count, elapsed seconds and rate per distinct time."""
    per_t = df.groupBy(F.col("timestamp").alias("t")).agg(F.count("*").alias("_n"))
    running = running_sum(per_t, ["t"], weight=F.col("_n"), out="processed_count")
    elapsed = (F.unix_micros("t") - F.lit(per_t.agg(F.min(F.unix_micros("t"))).scalar())) / 1_000_000
    return running.select("t", "processed_count", elapsed.cast("double").alias("elapsed_seconds")).select(
        "t", "processed_count", "elapsed_seconds",
        F.when(F.col("elapsed_seconds") == 0, F.lit(0.0))
        .otherwise(F.bround(F.col("processed_count") / F.col("elapsed_seconds"), 2)).alias("processing_rate"))


PERCENTILES = {"median": 0.5, "p95": 0.95, "p99": 0.99}


def latency_stats(log: DataFrame) -> DataFrame:
    """Per query type: totals, successes, failures and exact latency statistics of successes."""
    ok = F.col("status") == "success"
    totals = log.groupBy("query_type").agg(
        F.count("*").alias("total_queries"),
        F.count_if(ok).alias("successful_queries"),
        F.count_if(~ok | F.col("status").isNull()).alias("failed_queries"))
    timed = log.where(ok & F.col("execution_time_ms").isNotNull())
    basic = timed.groupBy("query_type").agg(
        F.avg("execution_time_ms").alias("avg_execution_time"),
        F.min("execution_time_ms").alias("min_execution_time"),
        F.max("execution_time_ms").alias("max_execution_time"))
    pct = exact_percentiles(timed, ["query_type"], "execution_time_ms", PERCENTILES)
    return (totals.join(basic, "query_type").join(pct, "query_type")
            .select("query_type", "total_queries", "successful_queries", "failed_queries",
                    "avg_execution_time", F.col("median").alias("median_execution_time"),
                    F.col("p95").alias("p95_execution_time"), F.col("p99").alias("p99_execution_time"),
                    "min_execution_time", "max_execution_time"))


def latency_report(stats: DataFrame) -> DataFrame:
    return stats.select(
        "query_type", "total_queries",
        (F.col("successful_queries") / F.col("total_queries") * 100).alias("success_rate"),
        F.col("avg_execution_time").alias("avg_time_ms"), F.col("median_execution_time").alias("median_time_ms"),
        F.col("p95_execution_time").alias("p95_time_ms"), F.col("p99_execution_time").alias("p99_time_ms"),
        F.col("min_execution_time").alias("min_time_ms"), F.col("max_execution_time").alias("max_time_ms"))


REPORT_HEADERS = {
    "query_type": "Query Type", "total_queries": "Total Queries", "success_rate": "Success Rate",
    "avg_time_ms": "Avg Time (ms)", "median_time_ms": "Median Time (ms)", "p95_time_ms": "P95 Time (ms)",
    "p99_time_ms": "P99 Time (ms)", "min_time_ms": "Min Time (ms)", "max_time_ms": "Max Time (ms)",
}


def latency_overview(report: DataFrame) -> DataFrame:
    """One line: totals, unweighted means across types, median of medians, best and worst type."""
    by_fast = F.struct(F.col("avg_time_ms"), F.col("query_type"))
    by_slow = F.struct(-F.col("avg_time_ms"), F.col("query_type"))
    out = report.agg(
        F.sum("total_queries").cast("long").alias("total_queries"),
        F.avg("success_rate").alias("overall_success_rate"),
        F.avg("avg_time_ms").alias("avg_latency_ms"),
        F.median("median_time_ms").alias("median_latency_ms"),
        F.avg("p95_time_ms").alias("p95_latency_ms"),
        F.avg("p99_time_ms").alias("p99_latency_ms"),
        F.min(by_fast)["query_type"].alias("best_query_type"),
        F.min(by_slow)["query_type"].alias("worst_query_type"),
        F.count("*").alias("_types"))
    return out.where(F.col("_types") > 0).drop("_types")


def filter_effectiveness(log: DataFrame) -> DataFrame:
    """Per target table: share of runs that matched, mean matches, best query type."""
    ok = (F.col("status") == "success") & F.col("row_count").isNotNull()
    per_table = log.groupBy("target_table").agg(
        F.count("*").alias("runs"),
        F.avg(F.when(F.coalesce(F.col("row_count"), F.lit(0)) > 0, 1.0).otherwise(0.0)).alias("matched_share"),
        F.avg(F.when(ok, F.col("row_count"))).alias("mean_matches"))
    per_type = (log.where(ok).groupBy("target_table", "query_type")
                .agg(F.avg("row_count").alias("m"))
                .groupBy("target_table")
                .agg(F.min(F.struct(-F.col("m"), F.col("query_type")))["query_type"].alias("best_query_type")))
    return per_table.join(per_type, "target_table", "left")


def first_runs(log: DataFrame, n: int = 3) -> DataFrame:
    """Run count and the first n run ids (by start time, then id) per query type.

    ``row_number() <= n`` is cut on the map side before the shuffle.
    """
    w = Window.partitionBy("query_type").orderBy("started_at", "run_id")
    first = (log.select("query_type", "run_id", "started_at").withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") <= n)
             .groupBy("query_type")
             .agg(F.sort_array(F.collect_list(F.struct("_rn", "run_id")))["run_id"].alias("first_run_ids")))
    runs = log.groupBy("query_type").agg(F.count("*").alias("runs"))
    return runs.join(first, "query_type")


def rank_by_duration(log: DataFrame) -> DataFrame:
    """Runs ranked by ascending duration (then id), with the fastest, slowest and gap."""
    timed = log.where(F.col("execution_time_ms").isNotNull())
    ranked = running_sum(timed.select("run_id", "execution_time_ms", "status"), ["execution_time_ms", "run_id"], out="rank")
    bounds = timed.agg(F.struct(F.min("execution_time_ms").alias("lo"),
                                F.max("execution_time_ms").alias("hi")).alias("b")).scalar()
    return ranked.withColumn("_b", bounds).select(
        "run_id", "rank", "execution_time_ms",
        F.when(F.col("status") == "success", F.lit("OK")).otherwise(F.lit("ERROR")).alias("outcome"),
        F.col("_b.lo").alias("fastest_ms"), F.col("_b.hi").alias("slowest_ms"),
        (F.col("_b.hi") - F.col("_b.lo")).alias("gap_ms"))


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 per query type with a mergeable quantile sketch."""
    timed = log.where((F.col("status") == "success") & F.col("execution_time_ms").isNotNull())
    q = F.percentile_approx("execution_time_ms", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("query_type").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "query_type", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"))


def customer_amount_percentiles(df: DataFrame) -> DataFrame:
    counts = df.groupBy("customer_id").agg(F.count("*").alias("payment_count"))
    pct = exact_percentiles(df, ["customer_id"], "amount", {"median_amount": 0.5, "p95_amount": 0.95})
    return counts.join(pct, "customer_id", "left").select("customer_id", "payment_count", "median_amount", "p95_amount")


def word_count(df: DataFrame, column: str) -> DataFrame:
    """Words split on runs of white space, lower-cased letter by letter, counted."""
    words = F.split(F.col(column), r"(?U)\s+")
    return (df.select(F.explode(words).alias("w")).where(F.col("w") != "")
            # These two letters are the ones that ``lower`` maps by their surroundings or to two characters.
            .groupBy(F.lower(F.translate("w", "\u0130\u03a3", "i\u03c3")).alias("word")).agg(F.count("*").alias("count")))
