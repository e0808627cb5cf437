"""Distributed ranking and percentiles, cell round trips, generators and table upkeep."""

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerflow.operators import aggregates as A
from ledgerflow.operators import cells as C
from ledgerflow.operators import generate as G
from ledgerflow.operators import ordered
from ledgerflow.operators import relational as R
from ledgerflow.plans import cell_queries, tables
from ledgerflow.sources import catalog
from ledgerflow.schemas import PAYMENT_ERROR


def _skewed(spark, n=4000):
    # Made-up amounts: one hot customer holds half the rows, with ties and nulls.
    rng = random.Random(7)
    rows = []
    for i in range(n):
        cust = "HOT" if i % 2 == 0 else f"C{i % 37}"
        amount = None if i % 97 == 0 else float(rng.choice([rng.randint(0, 50), rng.random() * 1000]))
        rows.append((cust, amount))
    return spark.createDataFrame(rows, "customer_id string, amount double"), rows


def test_exact_percentiles_match_numpy(spark):
    df, rows = _skewed(spark)
    got = {r.customer_id: (r.p50, r.p95, r.p99)
           for r in ordered.exact_percentiles(df, ["customer_id"], "amount", {"p50": .5, "p95": .95, "p99": .99}).collect()}
    groups = {}
    for c, a in rows:
        if a is not None:
            groups.setdefault(c, []).append(a)
    for c, vals in groups.items():
        want = np.percentile(vals, [50, 95, 99], method="linear")
        assert np.allclose(got[c], want), c


def test_percentile_small_case(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0)], "k string, v double")
    r = ordered.exact_percentiles(df, ["k"], "v", {"m": .5, "p95": .95, "p99": .99}).collect()[0]
    assert (r.m, round(r.p95, 6), round(r.p99, 6)) == (25.0, 38.5, 39.7)


def test_positions_are_a_permutation(spark):
    df, rows = _skewed(spark)
    got = ordered.positions(df, ["customer_id", "amount"]).collect()
    assert sorted(r.position for r in got) == list(range(len(rows)))
    in_order = sorted(got, key=lambda r: r.position)
    keyed = [(r.customer_id, (r.amount is not None, r.amount or 0)) for r in in_order]
    assert keyed == sorted(keyed)


def test_fees_and_instalments(spark):
    # A fee of one cent per euro, payments with a fee under four cents dropped, one line per two cents.
    amounts = spark.createDataFrame([(150,), (420,), (610,)], "cents int")
    fees = R.filter_rows(R.map_rows(amounts, {"cents": (F.col("cents") / 100).cast("int")}), F.col("cents") >= 4)
    lines = R.flat_map(fees, F.array_repeat(F.col("cents"), (F.col("cents") / 2).cast("int")), "fee")
    assert sorted(r.fee for r in lines.collect()) == [4, 4, 6, 6, 6]
    from ledgerflow.operators import joins as J
    payments = spark.createDataFrame([(f"RTP{i}", "CUST000001" if i < 9 else f"CUST00002{i % 2}") for i in range(14)],
                                     "transaction_id string, customer_id string")
    assert {r.total_rows for r in J.attach_total(payments).collect()} == {14}
    counts = {r.customer_id: r.n for r in J.attach_group_count(payments, "customer_id", "n").collect()}
    assert counts == {"CUST000001": 9, "CUST000020": 2, "CUST000021": 3}
    related = {r.customer_id: r.related_count for r in J.related_count(payments, "customer_id", "transaction_id").collect()}
    assert related == {"CUST000001": 8, "CUST000020": 1, "CUST000021": 2}


def test_limit_and_offset_partition_each_row(spark, data_dir):
    cells = spark.read.parquet(os.path.join(data_dir, "odd", "payment_cells.parquet"))
    for n in (0, 1, 3):
        head = C.cells_per_row_limit(cells, n)
        rest = C.cells_per_row_offset(cells, n)
        assert head.count() + rest.count() == cells.count()
        assert head.join(rest, "write_id").count() == 0


def test_sample_rows_keeps_whole_rows(spark, data_dir):
    cells = spark.read.parquet(os.path.join(data_dir, "sf0.01", "payment_cells.parquet"))
    kept = C.sample_rows(cells, 0.3, 7)
    rows = cells.select("table_name", "row_key").distinct().count()
    kept_rows = kept.select("table_name", "row_key").distinct()
    full = cells.join(kept_rows, ["table_name", "row_key"]).count()
    assert full == kept.count()
    share = kept_rows.count() / rows
    assert abs(share - 0.3) <= 4 * (0.3 * 0.7 / rows) ** 0.5
    again = C.sample_rows(cells.repartition(3), 0.3, 7)
    assert sorted(r.write_id for r in again.collect()) == sorted(r.write_id for r in kept.collect())


def test_layout_lookups_agree(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    results = [sorted((r.payment_id, r.customer_id, r.event_time, r.payment_type, r.status, r.amount, r.currency)
                      for r in f(spark, root).collect())
               for f in (cell_queries.payments_by_customer, cell_queries.payments_by_date,
                         cell_queries.payments_by_transaction, cell_queries.payments_by_id,
                         cell_queries.payments_by_id_date)]
    assert results[0]
    for other in results[1:]:
        assert other == results[0]


def test_generator_ignores_partitioning(spark):
    a = G.nested_payments(spark, 500, 100, "2024-03-01", "2024-03-31", 5)
    b = G.nested_payments(spark, 500, 100, "2024-03-01", "2024-03-31", 5).repartition(7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    ids = a.select("payment_header.payment_id").distinct().count()
    assert ids == 500
    created = a.agg(F.min("payment_header.created_at"), F.max("payment_header.created_at")).collect()[0]
    assert created[0] >= dt.datetime(2024, 3, 1) and created[1] < dt.datetime(2024, 4, 1)
    shares = {r.t: r.n / 500 for r in a.groupBy(F.col("payment_header.payment_type").alias("t"))
              .agg(F.count("*").alias("n")).collect()}
    for t, w in G.BULK_TYPES.items():
        assert abs(shares.get(t, 0) - w) < 0.08


def test_message_generator(spark):
    df = G.payment_messages(spark, 300, 3, "2024-02-01T00:00:00")
    rows = [json.loads(bytes(r.data)) for r in df.collect()]
    assert len({r["transaction_id"] for r in rows}) == 300
    assert sorted(json.loads(r["metadata"])["counter"] for r in rows) == list(range(1, 301))
    assert {r["payment_type"] for r in rows} <= set(G.MESSAGE_TYPES)
    assert all(10 <= r["amount"] <= 1000 for r in rows)


def test_ensure_table_creates_and_checks(spark, tmp_path):
    path = str(tmp_path / "errors")
    catalog.ensure_table(spark, "payment_errors", path, PAYMENT_ERROR)
    catalog.ensure_table(spark, "payment_errors", path, PAYMENT_ERROR)
    from pyspark.sql import types as T
    other = T.StructType(PAYMENT_ERROR.fields[:-1] + [T.StructField("timestamp", T.StringType())])
    with pytest.raises(catalog.SchemaMismatch, match="payment_errors.*timestamp"):
        catalog.ensure_table(spark, "payment_errors", path, other)


def test_export_report_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    back = tables.export_latency_report(spark, root, output=str(tmp_path / "report"))
    report = A.latency_report(A.latency_stats(spark.read.parquet(os.path.join(root, "query_runs.parquet"))))
    want = {r.query_type: r for r in report.collect()}
    for r in back.collect():
        w = want[r.query_type]
        assert int(r.total_queries) == w.total_queries
        for c in ("success_rate", "avg_time_ms", "median_time_ms", "p95_time_ms", "max_time_ms"):
            assert abs(float(r[c]) - w[c]) <= 1e-9 * max(1.0, abs(w[c]))


def test_general_operators(spark):
    import pandas as pd
    from ledgerflow.sources.tables import from_records
    payments = from_records(spark, [(500, "WIRE"), (20, "ACH"), (75, "ACH"), (900, "WIRE"), (60, "SEPA")], "amount long, payment_type string")
    assert from_records(spark, 5, None).count() == 5
    routed = R.split_routes(R.route(payments, [("review", F.col("amount") >= 500)], default="pass"), ["review", "pass"])
    assert (routed["review"].count(), routed["pass"].count()) == (2, 3)
    cents = R.map_with_resource(payments, lambda: {"unit": 100}, lambda found, pdf: pdf.assign(amount=pdf["amount"] * found["unit"]),
                                payments.schema)
    assert sorted(r.amount for r in cents.collect()) == [2000, 6000, 7500, 50000, 90000]
    largest = R.apply_per_group(payments, ["payment_type"], lambda pdf: pd.DataFrame(
        {"payment_type": [pdf["payment_type"].iloc[0]], "largest": [pdf["amount"].max()]}), "payment_type string, largest long")
    assert {r.payment_type: r.largest for r in largest.collect()} == {"WIRE": 900, "ACH": 75, "SEPA": 60}
    results = R.branch(payments, {"small": lambda d: d.where("amount < 100"), "types": lambda d: d.select("payment_type").distinct()})
    assert (results["small"].count(), results["types"].count()) == (3, 3)


def test_split_required_columns(spark, data_dir):
    from ledgerflow.sources import sinks
    payments = spark.read.parquet(os.path.join(data_dir, "odd", "payments.parquet"))
    broken = payments.limit(3).withColumn("status", F.lit(None).cast("string"))
    good, bad = sinks.split_required(payments.unionByName(broken))
    assert good.count() == payments.count() and bad.count() == 3
    assert set(bad.columns) == {"error_type", "error_message", "raw_data", "timestamp"}
