"""Small worked cases of the general operators."""

from ledgerflow.operators import aggregates as A
from ledgerflow.operators import joins as J
from ledgerflow.operators import payments as P
from ledgerflow.operators import relational as R


def test_clean_records_keeps_usable_profiles(spark):
    # Profiles made up for this test; each of the last four breaks one rule.
    rows = [("CUST000301", "\tNordhafen Reederei ", "Kasse@Nordhafen.example", "17"), ("CUST000302", "Olmo Tessuti", " UFFICIO@olmo.example", "  63"),
            ("CUST000303", "", "leer@firma.example", "20"), ("CUST000304", "Quay Mills", "a@quay.example", "n/a"),
            ("CUST000305", "Birk og Co", "b@birk.example", "-1"), ("CUST000306", "Ardo", None, "8.5")]
    df = spark.createDataFrame(rows, "customer_id string, name string, email string, age string")
    got = {r.customer_id: (r.name, r.age, r.email) for r in R.clean_records(df).collect()}
    assert got == {"CUST000301": ("Nordhafen Reederei", 17, "kasse@nordhafen.example"),
                   "CUST000302": ("Olmo Tessuti", 63, "ufficio@olmo.example")}


def test_row_key_small_case(spark):
    import datetime as dt
    df = spark.createDataFrame([("t1", "CUST001", dt.datetime(2024, 3, 15), "ACH")],
                               "transaction_id string, customer_id string, timestamp timestamp, payment_type string")
    key = P.build_row_keys(df, ["customer_id", "timestamp", "payment_type"]).collect()[0].row_key
    assert key == "CUST001#2024-03-15T00:00:00#ACH"


def test_latency_report_and_overview(spark):
    # Two failed runs without a time, and a slow and a fast kind of query.
    times_ms = {"by_date": [40.0, 60.0, 80.0, None], "by_customer": [7.0, 9.0, None]}
    rows = [(i, kind, ms, "success" if ms else "failed") for kind, all_ms in times_ms.items() for i, ms in enumerate(all_ms)]
    runs = spark.createDataFrame(rows, "run_id long, query_type string, execution_time_ms double, status string")
    stats = {r.query_type: (r.total_queries, r.successful_queries, r.failed_queries) for r in A.latency_stats(runs).collect()}
    assert stats == {"by_date": (4, 3, 1), "by_customer": (3, 2, 1)}
    overview = A.latency_overview(A.latency_report(A.latency_stats(runs))).collect()[0]
    assert (overview.total_queries, overview.best_query_type, overview.worst_query_type) == (7, "by_customer", "by_date")
    assert overview.avg_latency_ms == 34.0
    assert A.latency_overview(A.latency_report(A.latency_stats(runs)).limit(0)).count() == 0


def test_payments_grouped_with_profiles(spark):
    payments = spark.createDataFrame([("ACH77", "CUST000310"), ("WIRE5", "CUST000311"), ("ACH12", "CUST000310"), ("RTP9", "CUST000399")],
                                     "transaction_id string, customer_id string")
    profiles = spark.createDataFrame([("CUST000310", "Olmo"), ("CUST000311", "Quay"), ("CUST000312", "Birk")],
                                     "customer_id string, name string")
    grouped = {r.customer_id: (r.name, sorted(r.transactions)) for r in J.cogroup(
        profiles, payments.withColumnRenamed("transaction_id", "transactions"), "customer_id", "name", "transactions").collect()}
    assert grouped == {"CUST000310": ("Olmo", ["ACH12", "ACH77"]), "CUST000311": ("Quay", ["WIRE5"]),
                       "CUST000312": ("Birk", []), "CUST000399": ("Unknown", ["RTP9"])}
    first = J.inner_join_first(profiles, payments, "customer_id", ["transaction_id"])
    assert sorted((r.customer_id, r.transaction_id) for r in first.collect()) == [("CUST000310", "ACH12"), ("CUST000311", "WIRE5")]


def test_counts_per_status(spark):
    payments = spark.createDataFrame([("PENDING",), ("FLAGGED_FOR_REVIEW",), ("PENDING",), ("FAILED",)], "status string")
    assert {r.status: r.n for r in A.count_per_key(payments, ["status"], "n").collect()} == {
        "PENDING": 2, "FLAGGED_FOR_REVIEW": 1, "FAILED": 1}
    top = A.most_common(payments, "status").collect()[0]
    assert (top.status, top.occurrences) == ("PENDING", 2)


def test_amounts_are_rounded_once(spark):
    from ledgerflow.functions.money import cents_exact
    df = spark.createDataFrame([(2.00499999999999,), (2.675,), (-1.005,), (123456789012.345,)], "amount double")
    assert [str(r[0]) for r in df.select(cents_exact(df.amount)).collect()] == ["2.00", "2.68", "-1.01", "123456789012.35"]


def test_linked_accounts(spark, tmp_path):
    from ledgerflow.plans.review import linked_accounts
    rows = [("t1", "ACC3", "ACC2", "FRAUD_SUSPECT"), ("t1", "ACC3", "ACC2", "FRAUD_SUSPECT"), ("t2", "EXT9", "ACC3", "COMPLETED"),
            ("t3", "ACC7", "ACC7", "PENDING"), ("t4", "acc2", "ACC5", "COMPLETED")]
    (spark.createDataFrame(rows, "transaction_id string, sender_account string, receiver_account string, status string")
     .write.parquet(str(tmp_path / "payments.parquet")))
    assert sorted(map(tuple, linked_accounts(spark, str(tmp_path)).collect())) == [
        ("ACC2", "ACC2", 3, 1), ("ACC3", "ACC2", 3, 1), ("ACC5", "ACC5", 2, 0), ("ACC7", "ACC7", 1, 0),
        ("EXT9", "ACC2", 3, 1), ("acc2", "ACC5", 2, 0)]


def test_neighbours_of_one_node_are_spread(spark, monkeypatch):
    """A node with most of the links leaves no task with most of the rows."""
    from pyspark.sql import functions as F
    from ledgerflow.operators import components
    monkeypatch.setattr(J, "MANY_ROWS", 100, raising=False)
    hub = spark.range(2000).select(F.lit("b").alias("u"), F.format_string("a%05d", "id").alias("v"))
    pairs = hub.union(spark.createDataFrame([("c", "d"), ("c", "e"), ("a", "b")], "u string, v string"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    usual = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = components._nearest(pairs).select("u", "v", "m", F.spark_partition_id()).collect()
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    assert len(found) == len({r[:2] for r in found}) == 2003
    assert {(u, m) for u, _, m, _ in found} == {("b", "a00000"), ("c", "c"), ("a", "a")}
    tasks = [task for *_, task in found]
    assert max(map(tasks.count, set(tasks))) < 1000


def test_late_first_deliveries_stay(spark, tmp_path):
    """Files read newest first, one per batch, lose no message."""
    import datetime as dt
    import time
    from ledgerflow.plans.streams import deduplicate_messages
    folder = tmp_path / "payment_messages.parquet"
    for k in range(3):
        sent = dt.datetime(2024, 1, 20 - 5 * k)
        rows = [(f"{k}-{i}", b"{}", None, sent) for i in range(4)] + ([("0-0", b"{}", None, dt.datetime(2024, 1, 20))] if k == 2 else [])
        (spark.createDataFrame(rows, "message_id string, data binary, attributes map<string,string>, publish_time timestamp")
         .coalesce(1).write.mode("append").parquet(str(folder)))
        time.sleep(1)
    assert deduplicate_messages(spark, str(tmp_path), max_files=1).count() == 12


def test_components_stop_at_stars(spark, monkeypatch):
    """Nodes that have their smallest one as only neighbour take no round of contraction."""
    from ledgerflow.operators import components
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name, real=components.stored: written.append(name) or real(df, name))

    def found(*edges):
        written.clear()
        return dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))

    assert found((1, 2), (3, 1), (5, 9), (7, 7), (2, 2), (4, None)) == {1: 1, 2: 1, 3: 1, 5: 5, 9: 5, 7: 7}
    assert written == ["component-edges"]
    assert found((3, 1), (3, 2), (9, 3)) == dict.fromkeys((1, 2, 3, 9), 1)
    assert found(*[(k, k + 1) for k in range(1, 20)]) == dict.fromkeys(range(1, 21), 1) and len(written) > 2
