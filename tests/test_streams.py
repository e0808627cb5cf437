"""Streaming jobs give the same final result as a batch computation of the same rule."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import plain_rules as pr
from ledgerflow.operators import aggregates as A
from ledgerflow.operators import messages as M
from ledgerflow.operators.activity import sessions
from ledgerflow.plans import ingest, streams
from ledgerflow.streaming import streams as S

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, SCALE)


def _read(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def test_deduplicate(spark, root):
    got = streams.deduplicate_messages(spark, root)
    src = _read(spark, root, "payment_messages")
    assert got.count() == src.select("message_id").distinct().count()
    assert got.select("message_id").distinct().count() == got.count()


def test_tumbling_count(spark, root):
    got = {r.window_start: r.message_count for r in streams.tumbling_count(spark, root).collect()}
    src = _read(spark, root, "payment_messages").collect()
    want = collections.Counter()
    for r in src:
        t = r.publish_time
        want[t.replace(second=t.second - t.second % 10, microsecond=0)] += 1
    assert got == dict(want)


def test_running_count(spark, root):
    got = {r.payment_type: r.payment_count for r in streams.running_count(spark, root).collect()}
    src = _read(spark, root, "payments")
    want = {r.payment_type: r["count"] for r in src.groupBy("payment_type").count().collect()}
    assert got == want
    assert sum(got.values()) == src.count()


def test_live_monitor_matches_batch_windows(spark, root):
    got = streams.live_monitor(spark, root)
    payments = _read(spark, root, "payments")
    w = F.window("timestamp", "60 seconds", "5 seconds")
    batch = (A.monitor_inputs(payments).groupBy(w.alias("w")).agg(*A.monitor_measures())
             .select(F.col("w.start").alias("window_start"), *A.MONITOR_COLUMNS))
    assert sorted(got.collect()) == sorted(batch.collect())


def test_early_panes_by_count(spark, root):
    got = streams.early_panes_by_count(spark, root).collect()
    counts = collections.Counter()
    for r in _read(spark, root, "payment_messages").collect():
        t = r.publish_time
        counts[t.replace(second=0, microsecond=0)] += 1
    panes = collections.defaultdict(list)
    for r in got:
        panes[r.window_start].append(r)
    assert set(panes) == set(counts)
    for start, rows in panes.items():
        rows.sort(key=lambda r: r.pane_index)
        assert [r.pane_index for r in rows] == list(range(1, len(rows) + 1))
        assert sum(r.pane_count for r in rows) == counts[start]
        assert all(r.pane_count == 10 for r in rows[:-1])
        assert [r.is_final for r in rows] == [False] * (len(rows) - 1) + [True]


def test_early_panes_by_time_sum_to_windows(spark, root):
    got = streams.early_panes_by_time(spark, root)
    per_window = {r.window_start: r.n for r in got.groupBy("window_start").agg(F.sum("pane_count").alias("n")).collect()}
    src = _read(spark, root, "payment_messages")
    want = {r.window_start: r.n for r in src.groupBy(F.window("publish_time", "30 seconds").start.alias("window_start"))
            .agg(F.count("*").alias("n")).collect()}
    assert per_window == want


def test_session_count_brute_force(spark):
    # Made-up activity: two customers, rows exactly one gap apart, repeats and an out-of-order row.
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    times = {"A": [0, 10, 40, 70, 70, 101, 300], "B": [5, 34, 35, 65]}
    rows = [(c, base + dt.timedelta(seconds=s)) for c, ss in times.items() for s in ss]
    rows.append(("A", base + dt.timedelta(seconds=20)))
    df = spark.createDataFrame(rows, "customer_id string, timestamp timestamp")
    got = sorted((r.customer_id, r.session_start, r.session_end, r.row_count)
                 for r in S.session_counts(df, dt.timedelta(seconds=30)).collect())
    assert sorted(map(tuple, sessions(df, dt.timedelta(seconds=30)).collect())) == got
    want = []
    for c in sorted(times):
        ts = sorted(t for cc, t in rows if cc == c)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() >= 30:
                want.append((c, start, last + dt.timedelta(seconds=30), n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((c, start, last + dt.timedelta(seconds=30), n))
    assert got == sorted(want)


def test_session_count_job_matches_session_window(spark, root):
    got = sorted(map(tuple, streams.session_count(spark, root).collect()))
    want = sorted(map(tuple, S.session_counts(_read(spark, root, "payments"), dt.timedelta(seconds=30)).collect()))
    assert got == want


def test_sliding_mean(spark, root):
    got = {r.window_start: (r.row_count, r.mean_amount) for r in streams.sliding_mean(spark, root).collect()}
    acc = collections.defaultdict(list)
    for r in _read(spark, root, "payments").collect():
        epoch = int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp())
        for k in range(2):
            start = (epoch // 30 - k) * 30
            acc[dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)].append(r.amount)
    assert set(got) == set(acc)
    for k, v in acc.items():
        assert got[k][0] == len(v)
        assert abs(got[k][1] - sum(v) / len(v)) < 1e-6 * max(1.0, abs(sum(v) / len(v)))


def test_ingest_enriched_equals_batch(spark, root):
    got = ingest.ingest_enriched_payments(spark, root)
    src = _read(spark, root, "payment_messages").dropDuplicates(["message_id"])
    want = M.enrich_direct(src, ingest.AS_OF)
    assert got.count() == want.count()
    assert sorted(r.transaction_id or "" for r in got.collect()) == sorted(r.transaction_id or "" for r in want.collect())
    assert got.where(F.col("event_date") != F.to_date("timestamp")).count() == 0


def test_ingest_validated_rule(spark, root, tmp_path):
    out = str(tmp_path / "validated")
    got = ingest.ingest_validated_payments(spark, root, output=out)
    windows = S.latest_per_key(spark.read.parquet(f"{out}/window_counts"), ["window_start"])
    assert windows.agg(F.sum("message_count")).collect()[0][0] == got.count()
    seen, want = set(), 0
    for r in _read(spark, root, "payment_messages").collect():
        if r.message_id in seen:
            continue
        seen.add(r.message_id)
        obj, err = pr.parse(r.data)
        if err is not None:
            continue
        ok = (all(isinstance(obj.get(k), str) for k in M.STRING_FIELDS) and pr.is_number(obj.get("amount"))
              and pr.event_time(obj.get("timestamp")) is not None
              and all(obj.get(k) is None or isinstance(obj.get(k), str) for k in ("error_message", "metadata")))
        want += ok
    assert got.count() == want


def test_ingest_fanout_and_rails(spark, root):
    fan = ingest.ingest_fanout_payments(spark, root)
    assert fan.count() > 0
    assert fan.select("transaction_id").count() == fan.count()
    rails = ingest.ingest_rail_messages(spark, root)
    src = _read(spark, root, "rail_messages").dropDuplicates(["message_id"])
    from ledgerflow.operators import rails as RL
    assert rails.count() == RL.normalize(src, ingest.AS_OF).count()


def test_restart_adds_no_duplicates(spark, root, tmp_path):
    out = str(tmp_path / "warehouse")
    first = ingest.ingest_enriched_payments(spark, root, output=out).count()
    again = ingest.ingest_enriched_payments(spark, root, output=out).count()
    assert first == again


def test_day_range_prunes_warehouse_partitions(spark, root, tmp_path):
    from ledgerflow.operators import payments as P
    out = str(tmp_path / "wh")
    warehouse = ingest.ingest_enriched_payments(spark, root, output=out)
    rows = P.in_days(warehouse, "2024-01-10", "2024-01-12")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan or "event_date >= 2024-01-10" in plan
    want = warehouse.where((F.col("timestamp") >= dt.datetime(2024, 1, 10)) & (F.col("timestamp") < dt.datetime(2024, 1, 13)))
    assert rows.count() == want.count()


@pytest.fixture(scope="module")
def split_root(spark, data_dir, tmp_path_factory):
    """The sf0.001 message tables as three files each, read one file per micro-batch.

    The last file also repeats a message of the first one (a redelivery).
    """
    out = tmp_path_factory.mktemp("split")
    src_root = os.path.join(data_dir, SCALE)
    for name in ("payment_messages", "payments"):
        df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
        rows = df.collect()
        third = len(rows) // 3
        parts = [rows[:third], rows[third:2 * third], rows[2 * third:] + rows[:1]]
        for i, part in enumerate(parts):
            spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(
                str(out / f"{name}.parquet" / f"part={i}"))
    return str(out)


def test_ingest_over_several_batches(spark, root, split_root):
    got = ingest.ingest_enriched_payments(spark, split_root, max_files=1)
    src = _read(spark, root, "payment_messages").dropDuplicates(["message_id"])
    want = M.enrich_direct(src, ingest.AS_OF)
    assert got.count() == want.count()
    assert got.select("transaction_id", "timestamp").distinct().count() == \
        want.select("transaction_id", "timestamp").distinct().count()


def test_counts_and_panes_over_several_batches(spark, root, split_root):
    src = _read(spark, root, "payment_messages")
    total = src.count() + 1
    counted = streams.tumbling_count(spark, split_root, max_files=1)
    assert counted.agg(F.sum("message_count")).collect()[0][0] == total
    panes = streams.early_panes_by_count(spark, split_root, max_files=1).collect()
    assert sum(r.pane_count for r in panes) == total
    per_window = collections.defaultdict(list)
    for r in panes:
        per_window[r.window_start].append(r)
    for rows in per_window.values():
        rows.sort(key=lambda r: r.pane_index)
        assert [r.pane_index for r in rows] == list(range(1, len(rows) + 1))
        assert [r.is_final for r in rows] == [False] * (len(rows) - 1) + [True]
    running = streams.running_count(spark, split_root, max_files=1)
    assert running.agg(F.sum("payment_count")).collect()[0][0] == _read(spark, root, "payments").count() + 1


def test_profile_enrichment_on_a_stream(spark, root, tmp_path):
    from ledgerflow.operators import joins as J
    from ledgerflow.sources.tables import read_stream
    from ledgerflow.streaming import runner
    profiles = _read(spark, root, "customer_profiles")
    stream = J.enrich_with_profiles(read_stream(spark, root, "payments"), profiles, "2024-02-01T00:00:00")
    out = str(tmp_path / "enriched")
    runner.run(stream, str(tmp_path / "checkpoint"), path=out)
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    want = sorted(map(tuple, J.enrich_with_profiles(_read(spark, root, "payments"), profiles,
                                                    "2024-02-01T00:00:00").collect()), key=str)
    assert got == want


def test_fanout_state_cells(spark, root, tmp_path):
    from ledgerflow.operators import cells as C
    out = str(tmp_path / "fanout")
    ingest.ingest_fanout_payments(spark, root, output=out)
    state = C.current_values(spark.read.parquet(f"{out}/payment_state").drop("batch_id"))
    got = {(r.row_key, r.family, r.qualifier): r.value for r in state.collect()}
    src = _read(spark, root, "payment_messages").dropDuplicates(["message_id"])
    want = collections.defaultdict(set)
    for r in M.enriched_cells(src, ingest.AS_OF).collect():
        want[(r.row_key, r.family, r.qualifier)].add(r.value)
    assert set(got) == set(want)
    assert all(got[k] in want[k] for k in got)


def test_closed_windows_keep_their_state_in_few_partitions(spark, tmp_path, monkeypatch):
    """Every file is a batch that runs each state partition; late rows are still dropped from file to file."""
    import datetime as dt
    import time
    from ledgerflow.plans import streams
    from ledgerflow.schemas import TABLE_SCHEMAS
    monkeypatch.setattr(streams, "work_path", lambda spark, name: f"{tmp_path}/{name}")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    at = lambda hour, minute: dt.datetime(2024, 6, 3, hour, minute)
    for k, whens in enumerate([[at(10, 0), at(10, 5)], [at(11, 0)], [at(11, 1)], [at(10, 1), at(11, 2)]]):
        rows = [(f"{k}-{i}", "ACH", "C1", 1.0, "USD", "A", "B", when, "COMPLETED", "", "{}") for i, when in enumerate(whens)]
        spark.createDataFrame(rows, TABLE_SCHEMAS["payments"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/payments.parquet")
        time.sleep(1)
    closed = streams.close_on_watermark(spark, str(tmp_path)).collect()
    assert [(r.window_start, r.row_count) for r in closed] == [(at(10, 0), 2)]
    assert len([p for p in (tmp_path / "closed-windows/checkpoint/state/0").iterdir() if p.name.isdigit()]) <= 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
