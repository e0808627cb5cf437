"""Reports and aggregates over payments, profiles and the query-run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import aggregates as A
from ledgerflow.operators import joins as J
from ledgerflow.operators import relational as R
from ledgerflow.schemas import PAYMENT_COLUMNS
from ledgerflow.sources.tables import read_table

EXACT_SUM = "CAST(sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2))"
UTC_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments").select(*PAYMENT_COLUMNS)


def _profiles(spark, root):
    return read_table(spark, root, "customer_profiles")


def _runs(spark, root):
    return read_table(spark, root, "query_runs")


def payments_per_customer(spark, root):
    """Payment count and exact total amount per customer."""
    return A.payments_per_customer(_payments(spark, root))


PAYMENTS_PER_CUSTOMER_SQL = f"SELECT customer_id, count(*) AS payment_count, {EXACT_SUM} AS total_amount FROM payments GROUP BY customer_id"


def most_common_payment_type(spark, root):
    """The most frequent payment type."""
    return A.most_common(_payments(spark, root), "payment_type")


MOST_COMMON_PAYMENT_TYPE_SQL = """SELECT payment_type, count(*) AS occurrences FROM payments GROUP BY payment_type
 ORDER BY occurrences DESC, payment_type LIMIT 1"""


def daily_payment_totals(spark, root):
    """Rows, distinct payments and customers, exact totals and failures per day, type and currency."""
    return A.daily_payment_totals(_payments(spark, root))


DAILY_PAYMENT_TOTALS_SQL = f"""SELECT {UTC_DAY} AS day, payment_type, currency, count(*) AS row_count,
 count(DISTINCT transaction_id) AS payments, count(DISTINCT customer_id) AS customers, {EXACT_SUM} AS total_amount,
 count(*) FILTER (WHERE status = 'FAILED') AS failed_count FROM payments GROUP BY ALL"""


def approx_daily_active_customers(spark, root):
    """Rows per day and an estimate of the day's distinct customers."""
    return A.approx_daily_active_customers(_payments(spark, root))


def status_breakdown(spark, root):
    """Completed, pending and failed shares among those three statuses."""
    return A.status_breakdown(_payments(spark, root))


STATUS_BREAKDOWN_SQL = """WITH c AS (SELECT count(*) FILTER (WHERE status = 'COMPLETED') AS c,
 count(*) FILTER (WHERE status = 'PENDING') AS p, count(*) FILTER (WHERE status = 'FAILED') AS f FROM payments)
 SELECT c + p + f AS considered, c * 100.0 / (c + p + f) AS completed_pct, p * 100.0 / (c + p + f) AS pending_pct,
 f * 100.0 / (c + p + f) AS failed_pct FROM c WHERE c + p + f > 0"""


def monitor_stats(spark, root, as_of="2024-01-31T15:00:00", lookback=dt.timedelta(minutes=1)):
    """Fifteen monitoring measures over the payments of the last minute."""
    return A.monitor_stats(read_table(spark, root, "payments"), as_of, lookback)


def traffic_rate(spark, root, as_of="2024-01-31T15:00:00", lookback=dt.timedelta(seconds=60),
                 step=dt.timedelta(seconds=5), polls=720):
    """Trailing count, rate and change at each poll."""
    return A.traffic_rate(read_table(spark, root, "payments"), as_of, lookback, step, polls)


TRAFFIC_RATE_SQL = """WITH polls AS (SELECT k, TIMESTAMPTZ '2024-01-31 15:00:00+00' - to_seconds((719 - k) * 5) AS t
 FROM range(720) r(k)), c AS (SELECT k, t, (SELECT count(*) FROM payments p WHERE p."timestamp" >= t - INTERVAL 60 SECOND
 AND p."timestamp" <= t) AS n FROM polls)
 SELECT t AS poll_time, n AS trailing_count, n / 60.0 AS per_second,
 CASE WHEN lag(n) OVER (ORDER BY k) > 0 THEN n - lag(n) OVER (ORDER BY k) ELSE 0 END AS change FROM c"""


def processing_rate(spark, root):
    """Running processed count, elapsed seconds and rate per distinct time."""
    return A.processing_rate(_payments(spark, root))


PROCESSING_RATE_SQL = """WITH t AS (SELECT "timestamp" AS t, count(*) AS n FROM payments GROUP BY 1),
 r AS (SELECT t, sum(n) OVER (ORDER BY t) AS processed_count,
 (epoch_us(t) - (SELECT epoch_us(min(t)) FROM t)) / 1e6 AS elapsed_seconds FROM t)
 SELECT t, processed_count, elapsed_seconds,
 CASE WHEN elapsed_seconds = 0 THEN 0.0 ELSE round_even(processed_count / elapsed_seconds, 2) END AS processing_rate FROM r"""


def latency_stats(spark, root):
    """Per query type: totals and exact latency statistics of successful runs."""
    return A.latency_stats(_runs(spark, root))


_STATS = """SELECT query_type, count(*) AS total_queries, count(*) FILTER (WHERE status = 'success') AS successful_queries,
 count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS failed_queries,
 avg(execution_time_ms) FILTER (WHERE status = 'success') AS avg_execution_time,
 quantile_cont(execution_time_ms, 0.5) FILTER (WHERE status = 'success') AS median_execution_time,
 quantile_cont(execution_time_ms, 0.95) FILTER (WHERE status = 'success') AS p95_execution_time,
 quantile_cont(execution_time_ms, 0.99) FILTER (WHERE status = 'success') AS p99_execution_time,
 min(execution_time_ms) FILTER (WHERE status = 'success') AS min_execution_time,
 max(execution_time_ms) FILTER (WHERE status = 'success') AS max_execution_time
 FROM query_runs GROUP BY query_type HAVING count(execution_time_ms) FILTER (WHERE status = 'success') > 0"""
LATENCY_STATS_SQL = _STATS


def latency_report(spark, root):
    """Per-query-type latency report with success percentage."""
    return A.latency_report(A.latency_stats(_runs(spark, root)))


_REPORT = f"""SELECT query_type, total_queries, successful_queries * 100.0 / total_queries AS success_rate,
 avg_execution_time AS avg_time_ms, median_execution_time AS median_time_ms, p95_execution_time AS p95_time_ms,
 p99_execution_time AS p99_time_ms, min_execution_time AS min_time_ms, max_execution_time AS max_time_ms FROM ({_STATS})"""
LATENCY_REPORT_SQL = _REPORT


def latency_overview(spark, root):
    """One-line overview of the latency report."""
    return A.latency_overview(A.latency_report(A.latency_stats(_runs(spark, root))))


LATENCY_OVERVIEW_SQL = f"""SELECT sum(total_queries)::BIGINT AS total_queries, avg(success_rate) AS overall_success_rate,
 avg(avg_time_ms) AS avg_latency_ms, median(median_time_ms) AS median_latency_ms, avg(p95_time_ms) AS p95_latency_ms,
 avg(p99_time_ms) AS p99_latency_ms, arg_min(query_type, (avg_time_ms, query_type)) AS best_query_type,
 arg_min(query_type, (-avg_time_ms, query_type)) AS worst_query_type FROM ({_REPORT}) HAVING count(*) > 0"""


def filter_effectiveness(spark, root):
    """Per target table: match share, mean matches, most productive query type."""
    return A.filter_effectiveness(_runs(spark, root))


FILTER_EFFECTIVENESS_SQL = """WITH t AS (SELECT target_table, count(*) AS runs,
 avg(CASE WHEN coalesce(row_count, 0) > 0 THEN 1.0 ELSE 0.0 END) AS matched_share,
 avg(row_count) FILTER (WHERE status = 'success' AND row_count IS NOT NULL) AS mean_matches FROM query_runs GROUP BY 1),
 q AS (SELECT target_table, query_type, avg(row_count) AS m FROM query_runs WHERE status = 'success'
 AND row_count IS NOT NULL GROUP BY 1, 2),
 b AS (SELECT target_table, arg_min(query_type, (-m, query_type)) AS best_query_type FROM q GROUP BY 1)
 SELECT t.*, b.best_query_type FROM t LEFT JOIN b USING (target_table)"""


def match_summary(spark, root, n=3):
    """Per query type: number of runs and the first n run ids."""
    return A.first_runs(_runs(spark, root), n)


MATCH_SUMMARY_SQL = """SELECT query_type, count(*) AS runs,
 list(run_id ORDER BY started_at, run_id)[1:3] AS first_run_ids FROM query_runs GROUP BY query_type"""


def rank_by_duration(spark, root):
    """Runs ranked by ascending duration with OK/ERROR and the range of durations."""
    return A.rank_by_duration(_runs(spark, root))


RANK_BY_DURATION_SQL = """SELECT run_id, row_number() OVER (ORDER BY execution_time_ms, run_id) AS rank, execution_time_ms,
 CASE WHEN status = 'success' THEN 'OK' ELSE 'ERROR' END AS outcome,
 min(execution_time_ms) OVER () AS fastest_ms, max(execution_time_ms) OVER () AS slowest_ms,
 max(execution_time_ms) OVER () - min(execution_time_ms) OVER () AS gap_ms
 FROM query_runs WHERE execution_time_ms IS NOT NULL"""


def approx_latency_percentiles(spark, root):
    """Approximate p50, p95 and p99 latency per query type."""
    return A.approx_latency_percentiles(_runs(spark, root))


def customer_amount_percentiles(spark, root):
    """Per customer: payment count and exact median and 95th percentile amount."""
    return A.customer_amount_percentiles(_payments(spark, root))


CUSTOMER_AMOUNT_PERCENTILES_SQL = """SELECT customer_id, count(*) AS payment_count,
 quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.95) AS p95_amount FROM payments GROUP BY customer_id"""


def customer_payment_cogroup(spark, root):
    """Full outer grouping of customers and payments."""
    return J.cogroup_names(_profiles(spark, root), _payments(spark, root))


CUSTOMER_PAYMENT_COGROUP_SQL = """WITH p AS (SELECT customer_id, list_sort(list(transaction_id)) AS ids FROM payments GROUP BY 1)
 SELECT coalesce(c.customer_id, p.customer_id) AS customer_id, coalesce(c.name, 'Unknown') AS name,
 coalesce(p.ids, []) AS transaction_ids FROM customer_profiles c FULL OUTER JOIN p ON c.customer_id = p.customer_id"""


def first_payment_per_customer(spark, root):
    """Each profile joined to only its first payment."""
    return J.first_payment(_profiles(spark, root), _payments(spark, root))


FIRST_PAYMENT_PER_CUSTOMER_SQL = """SELECT c.customer_id, c.tier, arg_min(p.transaction_id, (p."timestamp", p.transaction_id))
 AS transaction_id, min(p."timestamp") AS "timestamp" FROM customer_profiles c JOIN payments p USING (customer_id)
 GROUP BY c.customer_id, c.tier"""


def customer_payment_types(spark, root):
    """Each profile with the sorted distinct payment types it used."""
    return J.payment_types_per_profile(_profiles(spark, root), _payments(spark, root))


CUSTOMER_PAYMENT_TYPES_SQL = """SELECT c.customer_id, coalesce((SELECT list_sort(list(DISTINCT payment_type)) FROM payments p
 WHERE p.customer_id = c.customer_id), []) AS payment_types FROM customer_profiles c"""


def enrich_payments_with_profiles(spark, root, as_of="2024-02-01T00:00:00"):
    """Each payment with its customer's tier, region and type."""
    return J.enrich_with_profiles(_payments(spark, root), _profiles(spark, root), as_of)


ENRICH_PAYMENTS_WITH_PROFILES_SQL = """SELECT p.transaction_id, p.customer_id, p.amount, p."timestamp", c.tier, c.region,
 c.customer_type, CASE WHEN c.customer_id IS NOT NULL THEN TIMESTAMPTZ '2024-02-01 00:00:00+00' END AS enriched_at
 FROM payments p LEFT JOIN customer_profiles c ON p.customer_id = c.customer_id"""


def payments_with_total(spark, root):
    """Every payment row with the global row count."""
    df = _payments(spark, root).select("transaction_id", "customer_id", "amount")
    return J.attach_total(df)


PAYMENTS_WITH_TOTAL_SQL = "SELECT transaction_id, customer_id, amount, (SELECT count(*) FROM payments) AS total_rows FROM payments"


def related_payment_count(spark, root):
    """Rows sharing each row's customer with a different transaction id."""
    df = _payments(spark, root).select("transaction_id", "customer_id")
    return J.related_count(df, "customer_id", "transaction_id").select("transaction_id", "customer_id", "related_count")


RELATED_PAYMENT_COUNT_SQL = """SELECT transaction_id, customer_id,
 count(*) OVER (PARTITION BY customer_id) - count(*) OVER (PARTITION BY customer_id, transaction_id) AS related_count
 FROM payments"""


def payments_with_customer_count(spark, root):
    """Every payment row with its customer's row count."""
    df = _payments(spark, root).select("transaction_id", "customer_id")
    return J.attach_group_count(df, "customer_id", "customer_rows").select("transaction_id", "customer_id", "customer_rows")


PAYMENTS_WITH_CUSTOMER_COUNT_SQL = """SELECT transaction_id, customer_id, count(*) OVER (PARTITION BY customer_id)
 AS customer_rows FROM payments"""


def tier_region_volume(spark, root):
    """Volume by customer tier, region and currency."""
    return J.tier_region_volume(_payments(spark, root), _profiles(spark, root))


TIER_REGION_VOLUME_SQL = f"""SELECT c.tier, c.region, p.currency, count(*) AS row_count,
 count(DISTINCT p.customer_id) AS customers, {EXACT_SUM.replace('amount', 'p.amount')} AS total_amount
 FROM payments p LEFT JOIN customer_profiles c ON p.customer_id = c.customer_id GROUP BY 1, 2, 3"""


def clean_customer_records(spark, root):
    """Cleaned customer records: trimmed names, parsed ages, normalised emails."""
    return R.clean_records(_profiles(spark, root))


def index_payments(spark, root):
    """Every payment row labelled with its position in a total order."""
    df = _payments(spark, root)
    order = ["timestamp", "transaction_id", "status", "amount"]
    rest = [c for c in PAYMENT_COLUMNS if c not in order]
    indexed = R.with_index(df, order + rest)
    return indexed.select("position", "transaction_id", "timestamp", "status", "amount")


INDEX_PAYMENTS_SQL = """SELECT row_number() OVER (ORDER BY "timestamp" NULLS FIRST, transaction_id NULLS FIRST,
 status NULLS FIRST, amount NULLS FIRST, payment_type NULLS FIRST, customer_id NULLS FIRST, currency NULLS FIRST,
 sender_account NULLS FIRST, receiver_account NULLS FIRST, error_message NULLS FIRST, metadata NULLS FIRST) - 1 AS position,
 transaction_id, "timestamp", status, amount FROM payments"""

ROUTES = [("ach", ["ACH"]), ("wire", ["WIRE"]), ("rtp", ["RTP"]), ("card", ["CREDIT", "DEBIT", "CARD"])]


def route_payments(spark, root):
    """Each payment tagged with the named output of its rail."""
    df = _payments(spark, root)
    routed = R.route(df, [(name, F.col("payment_type").isin(types)) for name, types in ROUTES])
    return routed.select("route", "transaction_id", "payment_type", "amount")


ROUTE_PAYMENTS_SQL = """SELECT CASE WHEN payment_type = 'ACH' THEN 'ach' WHEN payment_type = 'WIRE' THEN 'wire'
 WHEN payment_type = 'RTP' THEN 'rtp' WHEN payment_type IN ('CREDIT', 'DEBIT', 'CARD') THEN 'card' ELSE 'unrouted' END
 AS route, transaction_id, payment_type, amount FROM payments"""


def branch_payments(spark, root):
    """Independent and chained branches over one read of the payments."""
    df = _payments(spark, root)
    large = F.col("amount") >= 1000
    failed = F.col("status") == "FAILED"
    tagged = R.branch_tags(df, [("large", large), ("failed", failed), ("large_failed", large & failed)])
    return tagged.select("branch", "transaction_id", "amount", "status")


BRANCH_PAYMENTS_SQL = """SELECT 'large' AS branch, transaction_id, amount, status FROM payments WHERE amount >= 1000
 UNION ALL SELECT 'failed', transaction_id, amount, status FROM payments WHERE status = 'FAILED'
 UNION ALL SELECT 'large_failed', transaction_id, amount, status FROM payments WHERE amount >= 1000 AND status = 'FAILED'"""


def addenda_lines(spark, root):
    """One row per ACH addenda line of the nested payments."""
    df = read_table(spark, root, "bulk_payments")
    return df.select(F.col("payment_header.payment_id").alias("payment_id"),
                     F.col("payment_header.payment_type").alias("payment_type"),
                     F.posexplode("type_specific_data.addenda").alias("pos", "addendum")).select(
        "payment_id", "payment_type", (F.col("pos") + 1).cast("int").alias("line_no"), "addendum")


ADDENDA_LINES_SQL = """SELECT payment_header.payment_id AS payment_id, payment_header.payment_type AS payment_type,
 CAST(generate_subscripts(type_specific_data.addenda, 1) AS INTEGER) AS line_no, unnest(type_specific_data.addenda) AS addendum
 FROM bulk_payments WHERE len(type_specific_data.addenda) > 0"""
