"""Account positions, status periods, quality checks, lateness, write load, latency and exports on small rows made up for the tests."""

import datetime as dt
import hashlib
import hmac
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.tokens import hmac_sha256
from ledgerflow.operators import ledger, quality, requests
from ledgerflow.schemas import TABLE_SCHEMAS

DAY = dt.datetime(2024, 1, 10)


def payments(spark, *rows):
    """Payments with the given columns; the others have one sound value."""
    usual = {"payment_type": "WIRE", "customer_id": "C1", "amount": 5.0, "currency": "USD", "sender_account": "A", "receiver_account": "B",
             "timestamp": DAY, "status": "COMPLETED", "metadata": "{}"}
    schema = TABLE_SCHEMAS["payments"]
    return spark.createDataFrame([tuple((usual | row).get(f.name) for f in schema.fields) for row in rows], schema)


def test_account_positions(spark):
    later = DAY + dt.timedelta(days=2)
    table = payments(spark, {"transaction_id": "1", "amount": 2.675}, {"transaction_id": "1", "amount": 2.675},
                     {"transaction_id": "2", "amount": 10.0, "status": "PENDING"}, {"transaction_id": "2", "amount": 10.0, "timestamp": later},
                     {"transaction_id": "3", "amount": 7.0, "timestamp": later, "status": "FAILED"}, {"transaction_id": "3", "amount": 7.0},
                     {"transaction_id": "4", "amount": 1.0, "receiver_account": "A", "currency": "EUR", "status": "PROCESSED"},
                     {"transaction_id": "5", "amount": -3.0, "sender_account": "B", "receiver_account": "A", "timestamp": later})
    found = {(r.account, r.currency, r.day.day): (r.paid, r.received, r.balance) for r in ledger.account_positions(table).collect()}
    assert found == {key: tuple(map(Decimal, values)) for key, values in {
        ("A", "USD", 10): ("2.68", "0", "-2.68"), ("B", "USD", 10): ("0", "2.68", "2.68"), ("A", "EUR", 10): ("1", "1", "0"),
        ("A", "USD", 12): ("10", "-3", "-15.68"), ("B", "USD", 12): ("-3", "10", "15.68")}.items()}


def test_status_periods_across_ranges(spark):
    rng, want, rows = random.Random(3), [], []
    for ident, count in [("hot", 400), *((f"p{k}", rng.randint(1, 4)) for k in range(60))]:
        own = sorted({(DAY + dt.timedelta(seconds=rng.randint(0, count)), rng.choice("ABC")) for _ in range(count)})
        rows += [{"transaction_id": ident, "timestamp": t, "status": s} for t, s in own + own[:1]]
        begun = [(t, s) for k, (t, s) in enumerate(own) if not k or own[k - 1][1] != s]
        ends = [t for t, _ in begun[1:]] + [None]
        want += [(ident, k + 1, s, t, end) for k, ((t, s), end) in enumerate(zip(begun, ends))]
    rng.shuffle(rows)
    found = ledger.status_periods(payments(spark, *rows))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert ledger.status_periods(payments(spark, *rows).limit(0)).collect() == []


def test_quality_checks(spark):
    table = payments(spark, {"transaction_id": "fine"}, {"transaction_id": "fine", "status": "FAILED", "metadata": '{"a": 1}'},
                     {"transaction_id": "a", "customer_id": "c1"}, {"transaction_id": "a", "customer_id": "C1 "},
                     {"transaction_id": "b", "payment_type": "wire"}, {"transaction_id": "b", "currency": "usd"}, {"transaction_id": "b"},
                     {"transaction_id": "m", "metadata": None}, {"transaction_id": "m", "metadata": '{"a": 1, "a": 2}'},
                     {"transaction_id": "n", "metadata": "[1]"}, {"transaction_id": "n", "metadata": '{"a": NaN}'})
    profiles = spark.createDataFrame([("C1",), ("C1",), ("C2",)], "customer_id string")
    report = lambda rows: {r.check_name: (r.failed_rows, r.failed_payments) for r in quality.failed_checks(rows, profiles).collect()}
    assert report(table) == {"unknown_customer": (2, 1), "unknown_type": (1, 1), "unknown_currency": (1, 1), "bad_metadata": (4, 2), "contradictory": (5, 2)}
    assert set(report(table.limit(0)).values()) == {(0, 0)}


def test_tokens_equal_the_standard(spark):
    texts = ["CUST000001", "cust000001", "CUST000001 ", "Zoë", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    for secret in ("test-secret", "long" * 40):
        found = {r.t: r.token for r in table.select("t", hmac_sha256(F.col("t"), secret).alias("token")).collect()}
        assert found == {t: t if t is None else hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_blocks_cover_exactly_the_days(spark):
    spans = [(0, 1), (5, 5), (-70, 900), (7, 65), (8, 64), (19000, 19031)]
    blocks = requests.covering_blocks(F.col("a"), F.col("b"))
    for row in spark.createDataFrame(spans, "a long, b long").select("a", "b", blocks.alias("blocks")).collect():
        days = [d for b in row.blocks for d in range(b.number * b.width, (b.number + 1) * b.width)]
        assert sorted(days) == list(range(row.a, row.b)), row
    ages = spark.createDataFrame([(-719162, 2932896)], "a long, b long").select(F.size(blocks).alias("n")).collect()[0].n
    assert ages < 100


def test_matches_of_requests_stay_where_they_are_found(spark):
    """Each request counts whole and boundary days exactly, and the listed matches are not shuffled again."""
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    paid = spark.createDataFrame([(c, f"{c}{d}{h}", kind, 1.0, at(d, h)) for c in "ab" for d in range(1, 6) for h in (0, 9, 23) for kind in ("ACH", "RTP")],
                                 "customer_id string, transaction_id string, payment_type string, amount double, timestamp timestamp")
    asked = spark.createDataFrame([(1, "a", ["ACH", "ACH"], "2024-05-01T09:00:00", "2024-05-04T23:00:00", "by_date"), (2, "a", [], "2024-05-02T00:00:00", "2024-05-03T00:00:00", "by_customer"),
                                   (3, "b", None, "2024-05-05T10:00:00", "2024-05-05T23:00:00", "by_date"), (4, "b", ["RTP"], "2024-05-05", "2024-05-06T00:00:00", "by_date")],
                                  "request_id long, customer_id string, transaction_types array<string>, start_date string, end_date string, query_type string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        answers = requests.answer(asked, paid)
        found = answers.groupBy("request_id", "valid", "match_count").agg(F.count("transaction_id")).collect()
        plan = answers._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert sorted(map(tuple, found)) == [(1, True, 10, 10), (2, True, 6, 6), (3, True, 0, 0), (4, False, None, 0)]
    assert ">= _start" in plan[:plan.index("Exchange")]


def test_layouts_hold_the_cells_of_their_payments_in_key_order(spark, data_dir, tmp_path):
    from ledgerflow.operators import reshape
    from ledgerflow.plans import tables
    bulk = spark.read.parquet(f"{data_dir}/odd/bulk_payments.parquet")
    tables.write_layouts(spark, bulk, f"{tmp_path}/layouts")
    stored, columns = spark.read.parquet(f"{tmp_path}/layouts"), ["payment_id", "family", "qualifier", "value"]
    wanted = reshape.bulk_to_cells(bulk).select(*columns)
    for layout in ("payments_by_id", "payments_by_id_date"):
        own = stored.where(F.col("layout") == layout)
        assert own.select(*columns).exceptAll(wanted).count() == wanted.exceptAll(own.select(*columns)).count() == 0
        for path in own.inputFiles():
            keys = [tuple(r) for r in spark.read.parquet(path).select("row_key", "family", "qualifier").coalesce(1).collect()]
            assert keys == sorted(keys)


def test_tasks_that_write_layouts_take_few_rows(spark, tmp_path, monkeypatch):
    from ledgerflow.operators import generate
    from ledgerflow.plans import tables
    from ledgerflow.sources import sinks
    monkeypatch.setattr(sinks, "STORED_ROWS_PER_TASK", 100, raising=False)
    bulk = generate.nested_payments(spark, 1000, 50, "2024-03-01", "2024-03-31", 3)
    assert tables.write_layouts(spark, bulk, f"{tmp_path}/layouts").count() == 5000
    written = spark.read.parquet(f"{tmp_path}/layouts").groupBy(F.input_file_name()).agg(F.countDistinct("row_key").alias("n"))
    assert written.agg(F.max("n")).first()[0] < 300
