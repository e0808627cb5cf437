"""Recovery, copies, compaction, counters and sessions on small rows made up for the tests."""

import datetime as dt
import json
import random
import time

from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.operators import activity, recovery
from ledgerflow.operators import aggregates as A
from ledgerflow.operators.ordered import positions, running_sum
from ledgerflow.plans import streams
from ledgerflow.schemas import TABLE_SCHEMAS

CELLS = "write_id long, table_name string, row_key string, family string, qualifier string, value string, ts timestamp"
DAY = dt.datetime(2024, 1, 10)


def payment(ident, **changes):
    fields = {"transaction_id": ident, "payment_type": "WIRE", "customer_id": "C1", "amount": 5.5, "currency": "USD", "sender_account": "A",
              "receiver_account": "B", "timestamp": "2024-01-10 00:00:00", "status": "COMPLETED", "error_message": "", "metadata": "{}"}
    return fields | changes


def test_full_filter_still_gives_exact_results(spark, monkeypatch):
    monkeypatch.setattr(recovery, "FILTER_WORDS", 2)
    known = spark.range(0, 500, 2).select(F.col("id").cast("string").alias("transaction_id"))
    asked = spark.range(500).select(F.col("id").cast("string").alias("transaction_id"), F.lit(1).alias("other"))
    assert sorted(int(r.transaction_id) for r in recovery.without_known(asked, known).collect()) == list(range(1, 500, 2))


def test_counter_gaps(spark):
    rng = random.Random(4)
    held = sorted(rng.sample(range(1, 3000), 900)) + [10 ** 15]
    rows = [(n, DAY + dt.timedelta(seconds=n % 1000 + again)) for n in held for again in range(rng.choice([1, 2]))]
    at = lambda n: DAY + dt.timedelta(seconds=n % 1000)
    want = [(a + 1, b - 1, b - a - 1, at(a), at(b)) for a, b in zip(held, held[1:]) if b > a + 1]
    counted = spark.createDataFrame(rows, "counter long, timestamp timestamp")
    assert sorted(map(tuple, activity.counter_gaps(counted).collect())) == want
    assert activity.counter_gaps(counted.limit(0)).collect() == []


def test_sessions_across_slices(spark):
    rng, gap = random.Random(6), dt.timedelta(seconds=30)
    times = {c: sorted(DAY + dt.timedelta(seconds=rng.randint(0, 1500)) for _ in range(n)) for c, n in (("busy", 300), ("calm", 12), ("once", 1))}
    want = []
    for customer, own in times.items():
        groups = [[own[0]]]
        for t in own[1:]:
            groups.append([t]) if t - groups[-1][-1] >= gap else groups[-1].append(t)
        want += [(customer, g[0], g[-1] + gap, len(g)) for g in groups]
    events = spark.createDataFrame([(c, t) for c, own in times.items() for t in own], "customer_id string, timestamp timestamp")
    for length in (dt.timedelta(seconds=20), dt.timedelta(seconds=60), dt.timedelta(hours=1)):
        assert sorted(map(tuple, activity.sessions(events, gap, slice_length=length).collect())) == sorted(want)
    assert sum(r.sessions * r.mean_payments for r in activity.session_summary(events, gap).collect()) == 313


def test_running_sums_and_positions(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 5 + ["cold", None]), k, rng.randint(0, 9)) for k in rng.sample(range(5000), 800)]
    table = spark.createDataFrame(rows, "g string, k long, w long")
    sums, places = {}, {}
    for g, k, w in sorted(rows, key=lambda r: r[1]):
        sums[g, k] = w + max((v for (h, _), v in sums.items() if h == g), default=0)
        places[g, k] = sum(h == g for h, _ in places)
    assert {(r.g, r.k): r.running_total for r in running_sum(table, ["k"], ["g"], F.col("w")).collect()} == sums
    assert {(r.g, r.k): r.position for r in positions(table, ["k"], ["g"], size="n").collect()} == places


def test_texts_of_amounts_and_words(spark):
    amounts = {598.6: "598.6", 1000.0: "1000.0", 12345678.9: "12345678.9", 1e7: "10000000.0", 0.0001: "0.0001", -2.5e8: "-250000000.0", 1e22: "10000000000000000000000.0"}
    found = spark.createDataFrame([(a,) for a in amounts], "a double").select("a", money.plain_text(F.col("a")).alias("t")).collect()
    assert {r.a: r.t for r in found} == amounts
    words = spark.createDataFrame([("ΟΔΟΣ İx",), ("οδοσ IX ix",)], "memo string")
    assert {r.word: r["count"] for r in A.word_count(words, "memo").collect()} == {"οδοσ": 2, "ix": 3}


def test_backlog_read_newest_first_loses_no_row(spark, tmp_path):
    for k in range(3):
        sent = dt.datetime(2024, 6, 1) - dt.timedelta(days=60 * k)
        rows = [(f"{k}-{i}", b"{}", None, sent) for i in range(12)]
        spark.createDataFrame(rows, TABLE_SCHEMAS["payment_messages"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/payment_messages.parquet")
        time.sleep(1)
    panes = streams.early_panes_by_count(spark, str(tmp_path), max_files=1).collect()
    assert sorted((r.pane_index, r.pane_count, r.is_final) for r in panes) == [(1, 10, False)] * 3 + [(2, 2, True)] * 3
