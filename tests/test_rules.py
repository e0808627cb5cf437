"""Jobs without checking SQL, checked against plain-Python statements of their rules."""

import collections
import datetime as dt
import json
import os
import re

import pytest

import plain_rules as pr
from ledgerflow.plans import analytics, cell_queries, payment_queries

SCALES = ["sf0.001", "odd"]


def _rows(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).collect()


def _utc(t):
    return t.replace(tzinfo=None)


@pytest.mark.parametrize("scale", SCALES)
def test_detail_by_tier(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = sorted(map(tuple, payment_queries.detail_by_tier(spark, root).collect()), key=str)
    want = []
    for r in _rows(spark, root, "payments"):
        meta = pr.object_text(r.metadata) if r.metadata is not None else None
        premium = isinstance(meta, dict) and meta.get("tier") == "PREMIUM_CUSTOMER"
        keep = {"transaction_id", "amount", "status", "payment_type", "timestamp"}
        want.append(tuple(v if premium or k in keep else None for k, v in r.asDict().items()))
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_clean_customer_records(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.customer_id: (r.name, r.age, r.email) for r in analytics.clean_customer_records(spark, root).collect()}
    want = {}
    for r in _rows(spark, root, "customer_profiles"):
        name = (r.name or "").strip()
        age_text = (r.age or "").strip()
        age = int(age_text) if re.fullmatch(r"[+-]?[0-9]+", age_text) else None
        if name and age is not None and age > 0:
            want[r.customer_id] = (name, age, r.email.strip().lower() if r.email is not None else None)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_monitor_stats(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    as_of = dt.datetime(2024, 1, 31, 15, 0, 0)
    lookback = dt.timedelta(days=3)
    got = analytics.monitor_stats(spark, root, as_of="2024-01-31T15:00:00", lookback=lookback).collect()[0]
    rows = [r for r in _rows(spark, root, "payments") if as_of - lookback <= _utc(r.timestamp) <= as_of]
    metas = [pr.object_text(r.metadata) if r.metadata is not None else None for r in rows]
    ptimes = [m["processing_time"] for m in metas if m and pr.is_number(m.get("processing_time"))]
    retries = [m["retry_count"] for m in metas if m and isinstance(m.get("retry_count"), int)
               and not isinstance(m.get("retry_count"), bool)]
    amounts = [r.amount for r in rows]

    def joined(values):
        return ",".join(sorted({v for v in values if v is not None}, key=lambda s: s.encode()))

    assert got.total_records == len(rows)
    assert got.avg_amount == pytest.approx(sum(amounts) / len(amounts) if amounts else 0.0)
    assert got.unique_customers == len({r.customer_id for r in rows})
    assert got.failed_count == sum(r.status == "FAILED" for r in rows)
    assert got.avg_processing_time == pytest.approx(sum(ptimes) / len(ptimes) if ptimes else 0.0)
    assert got.avg_retry_count == pytest.approx(sum(retries) / len(retries) if retries else 0.0)
    assert got.channels == joined(m.get("channel") if m and isinstance(m.get("channel"), str) else None
                                  for m in metas)
    assert got.payment_types == joined(r.payment_type for r in rows)


def test_monitor_stats_empty_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = analytics.monitor_stats(spark, root, as_of="2030-01-01T00:00:00").collect()
    assert len(got) == 1
    assert got[0].total_records == 0 and got[0].avg_amount == 0.0 and got[0].regions == ""


@pytest.mark.parametrize("scale", SCALES)
def test_decode_json_cells(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.row_key: r for r in cell_queries.decode_json_cells(spark, root).collect()}
    newest = {}
    for c in _rows(spark, root, "payment_cells"):
        if c.table_name != "payments_by_transaction":
            continue
        k = (c.row_key, c.family, c.qualifier)
        if k not in newest or (c.ts, c.write_id) > (newest[k].ts, newest[k].write_id):
            newest[k] = c
    keys = {k[0] for k in newest}
    assert set(got) == keys
    for key in keys:
        def val(f, q):
            c = newest.get((key, f, q))
            return c.value if c else None
        row = got[key]
        parts = key.split("#")
        assert row.transaction_id == parts[0]
        assert row.customer_id == (parts[1] if len(parts) > 1 else None)
        account = pr.object_text(val("party_info", "originator:account_info")) or {}
        routing = account.get("routing_info") if isinstance(account.get("routing_info"), dict) else {}
        assert row.account_id == (account.get("account_id") if isinstance(account.get("account_id"), str) else None)
        assert row.routing_type == (routing.get("type") if isinstance(routing.get("type"), str) else None)
        text = val("type_specific", "addenda")
        try:
            addenda = json.loads(text) if text is not None else None
        except ValueError:
            addenda = None
        assert row.addenda == (addenda if isinstance(addenda, list) else None)
        amount = val("amount_info", "value")
        try:
            want_amount = float(amount) if amount is not None else None
        except ValueError:
            want_amount = None
        assert row.amount == want_amount


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_queries_within_bounds(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    days = collections.defaultdict(set)
    rows = collections.Counter()
    for r in _rows(spark, root, "payments"):
        day = _utc(r.timestamp).date()
        days[day].add(r.customer_id)
        rows[day] += 1
    for r in analytics.approx_daily_active_customers(spark, root).collect():
        assert r.payment_rows == rows[r.day]
        assert abs(r.approx_customers - len(days[r.day])) <= 0.05 * len(days[r.day])
    runs = collections.defaultdict(list)
    for r in _rows(spark, root, "query_runs"):
        if r.status == "success" and r.execution_time_ms is not None:
            runs[r.query_type].append(r.execution_time_ms)
    for r in analytics.approx_latency_percentiles(spark, root).collect():
        values = sorted(runs[r.query_type])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values) - 1
            target = q * (n - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_traffic_rate_long_lookback(spark, data_dir):
    import compare
    root = os.path.join(data_dir, "sf0.01")
    sql = """WITH polls AS (SELECT k, TIMESTAMPTZ '2024-01-31 15:00:00+00' - to_seconds((99 - k) * 7) AS t
     FROM range(100) r(k)), c AS (SELECT k, t, (SELECT count(*) FROM payments p
     WHERE p."timestamp" >= t - INTERVAL 3600 SECOND AND p."timestamp" <= t) AS n FROM polls)
     SELECT t AS poll_time, n AS trailing_count, n / 3600.0 AS per_second,
     CASE WHEN lag(n) OVER (ORDER BY k) > 0 THEN n - lag(n) OVER (ORDER BY k) ELSE 0 END AS change FROM c"""
    got = analytics.traffic_rate(spark, root, lookback=dt.timedelta(hours=1), step=dt.timedelta(seconds=7), polls=100)
    assert not compare.diff(got, compare.duck(root), sql)
