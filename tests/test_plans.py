"""Plan properties: filters reach the Parquet scan, the JVM-only jobs run no Python, retries write nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import analytics, cell_queries, payment_queries
from ledgerflow.sources import sinks

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job,pushed", [
    (payment_queries.customer_history, "EqualTo(customer_id,CUST000001)"),
    (payment_queries.date_range_activity, "GreaterThanOrEqual(timestamp,"),
    (payment_queries.failed_of_type, "EqualTo(status,FAILED)"),
    (cell_queries.key_prefix, "StringStartsWith(row_key,CUST000001#)"),
    (cell_queries.payments_by_customer, "GreaterThanOrEqual(row_key,CUST000001#2024-01-01T00:00:00)"),
    (cell_queries.payments_by_date, "LessThan(row_key,2024-02-01T00:00:00)"),
])
def test_filters_reach_the_scan(spark, root, job, pushed):
    plan = _plan(job(spark, root))
    assert pushed in plan


@pytest.mark.parametrize("job", [
    payment_queries.customer_history, payment_queries.answer_lookup_requests, payment_queries.current_payments,
    cell_queries.current_cell_values, cell_queries.condition_filter, cell_queries.payments_by_id,
    cell_queries.decode_json_cells, analytics.monitor_stats, analytics.tier_region_volume,
    analytics.daily_payment_totals,
    
])
def test_jobs_stay_in_the_jvm(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan[:2000]


@pytest.fixture(scope="module")
def by_day(spark, root, tmp_path_factory):
    """A folder whose payments are stored in day folders."""
    folder = tmp_path_factory.mktemp("by-day")
    sinks.append_payments(spark.read.parquet(os.path.join(root, "payments.parquet")), str(folder / "payments.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    payment_queries.customer_day_type, payment_queries.customer_date_range, payment_queries.customer_type_range,
    payment_queries.daily_active_customers, payment_queries.payment_type_volume, payment_queries.date_range_activity,
    payment_queries.relative_range, payment_queries.customer_high_value, payment_queries.daily_summary,
    payment_queries.month_of_type, payment_queries.repeat_customers, payment_queries.recent_large,
    analytics.monitor_stats, analytics.traffic_rate,
])
def test_time_ranges_read_only_their_days(spark, root, by_day, job):
    pruned, whole = job(spark, by_day), job(spark, root)
    assert "PartitionFilters: [isnotnull(event_date" in _plan(pruned)
    assert pruned.columns == whole.columns
    assert sorted(map(str, pruned.collect())) == sorted(map(str, whole.collect()))


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(payment_queries.customer_amounts(spark, root))
    assert "ReadSchema: struct<transaction_id:string,payment_type:string,customer_id:string,amount:double," \
           "status:string>" in plan


def test_retried_batch_writes_nothing_twice(spark, root, tmp_path):
    rows = spark.read.parquet(os.path.join(root, "payments.parquet"))
    path = str(tmp_path / "warehouse")
    sinks.append_payments(rows, path, batch_id=7)
    sinks.append_payments(rows, path, batch_id=7)
    sinks.append_payments(rows.limit(5), path, batch_id=8)
    back = sinks.read_warehouse(spark, path)
    assert back.count() == rows.count() + 5
    assert back.where(F.col("event_date") != F.to_date("timestamp")).count() == 0
