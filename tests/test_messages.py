"""Message parsing, validation, enrichment and rail normalisation against plain-Python rules."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

import plain_rules as pr
from ledgerflow.operators import aggregates as A
from ledgerflow.operators import messages as M
from ledgerflow.operators import rails as RL
from ledgerflow.schemas import MESSAGE

AS_OF = "2024-02-01T00:00:00"

# Payloads made up for the test: valid, malformed and borderline JSON.
TRICKY = [
    b'{"a": 1}',
    b'  {"a": 1}\n',
    b'{"a": 1} {"b": 2}',
    b'{"a": 1}}',
    b'{"a": 1} x',
    b'{"a": 1, "a": 2}',
    b'{"a": NaN}',
    b'[1, 2]',
    b'"text"',
    b'42',
    b'',
    b'   ',
    b'\xff\xfe{"a": 1}',
    b'{"a": "\xc3\x28"}',
    b'{"a": "x\\"}"}',
    b'{"a": "brace } and \\\\"}',
    b'{"a": {"b": [1, {"c": null}]}}',
    b'{"a": 1',
    b'{"a": true, "b": false, "c": null}',
]


def _messages(spark, payloads):
    rows = [(f"m{i:03d}", p, None, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE)


def _table(spark, data_dir, scale, name):
    return spark.read.parquet(os.path.join(data_dir, scale, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def messages(request, spark, data_dir):
    return _table(spark, data_dir, request.param, "payment_messages")


def test_strict_parse_of_tricky_payloads(spark):
    got = {r.message_id: r.error_type for r in M.parse_messages(_messages(spark, TRICKY), AS_OF).collect()}
    want = {f"m{i:03d}": pr.parse(p)[1] for i, p in enumerate(TRICKY)}
    assert got == want


def test_parse_and_dead_letters_partition_the_input(messages):
    parsed = M.parse_messages(messages, AS_OF).collect()
    want = [pr.parse(r.data)[1] for r in messages.collect()]
    assert sorted(map(str, (r.error_type for r in parsed))) == sorted(map(str, want))
    dead = M.dead_letters(messages, AS_OF).count()
    assert dead == sum(1 for w in want if w is not None)
    assert dead + sum(1 for r in parsed if r.error_type is None) == messages.count()


def test_require_fields(messages):
    want = 0
    for r in messages.collect():
        obj, err = pr.parse(r.data)
        if err is None and all(k in obj for k in M.REQUIRED_KEYS):
            want += 1
    assert M.require_keys(messages).count() == want


def test_quality_summary(messages):
    rows = collections.Counter()
    for r in messages.collect():
        obj, err = pr.parse(r.data)
        rows[pr.category(obj, err)] += 1
    got = {r.category: r.rows for r in M.quality_summary(messages).collect()}
    assert got == dict(rows)


def test_event_times(messages):
    got = {}
    for r in M.event_times(messages).collect():
        got.setdefault(r.message_id, r.event_time)
    for r in messages.collect():
        obj, err = pr.parse(r.data)
        want = pr.event_time(obj.get("timestamp")) if err is None else None
        assert got[r.message_id] == want, r.message_id


def test_enrich_direct(messages):
    out = M.enrich_direct(messages, AS_OF).collect()
    got = {r.message_id: r for r in out}
    accepted = 0
    for r in messages.collect():
        obj, err = pr.parse(r.data)
        ok = (err is None
              and all(isinstance(obj.get(k), str) for k in M.STRING_FIELDS)
              and pr.numeric(obj.get("amount")) is not None
              and pr.wire_time(obj.get("timestamp")) is not None
              and pr.object_text(obj.get("metadata")) is not None)
        assert (r.message_id in got) == ok, r.message_id
        if not ok:
            continue
        accepted += 1
        row = got[r.message_id]
        amount = pr.numeric(obj["amount"])
        meta = json.loads(row.metadata)
        assert meta["payment_metrics"] == {"amount_category": pr.amount_category(amount),
                                           "amount_cents": pr.cents(amount), "is_high_value": amount >= 1000}
        assert meta["account_analysis"]["accounts_match"] == (obj["sender_account"] == obj["receiver_account"])
        assert meta["processing"]["processor_version"] == "1.0.0"
        for k, v in pr.object_text(obj["metadata"]).items():
            if k not in ("processing", "payment_metrics", "account_analysis"):
                assert meta[k] == v
        if "error_message" not in obj:
            assert row.error_message == ""
        elif isinstance(obj["error_message"], str):
            assert row.error_message == obj["error_message"]
    assert accepted == len(out)


def test_enrich_consolidated_keeps_every_field(messages):
    got = {r.message_id: json.loads(r.payment) for r in M.enrich_consolidated(messages, AS_OF).collect()}
    for r in messages.collect():
        obj, err = pr.parse(r.data)
        ok = (err is None and pr.object_text(obj.get("metadata")) is not None
              and pr.numeric(obj.get("amount")) is not None
              and isinstance(obj.get("sender_account"), str) and isinstance(obj.get("receiver_account"), str))
        assert (r.message_id in got) == ok, r.message_id
        if ok:
            payment = got[r.message_id]
            assert set(payment) == set(obj)
            meta = json.loads(payment["metadata"])
            assert meta["processing"]["environment"] == "development"
            assert meta["payment_analysis"]["amount_category"] == pr.amount_category(pr.numeric(obj["amount"]))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rails(request, spark, data_dir):
    return _table(spark, data_dir, request.param, "rail_messages")


def test_validate_rails(rails):
    got = {}
    for r in RL.validate(rails).collect():
        got.setdefault(r.message_id, r)
    for r in rails.collect():
        obj, err = pr.parse(r.data)
        if err is not None:
            assert r.message_id not in got
            continue
        rail = obj.get("payment_type").upper() if isinstance(obj.get("payment_type"), str) else None
        if rail not in RL.REGISTRY:
            want = ["unknown_rail"]
        else:
            spec = RL.REGISTRY[rail]
            problems = set()
            a = obj.get("amount", ...)
            if a is ...:
                problems.add("missing:amount")
            elif not isinstance(a, float):
                problems.add("type:amount")
            for f in spec["required"]:
                if f not in obj:
                    problems.add(f"missing:{f}")
                elif not isinstance(obj[f], str):
                    problems.add(f"type:{f}")
            for f in spec["optional"]:
                if f in obj and not isinstance(obj[f], str):
                    problems.add(f"type:{f}")
            want = sorted(problems)
        assert got[r.message_id].violations == want, r.message_id
        assert got[r.message_id].valid == (want == [])


def test_normalize_rails(rails):
    got = {}
    for r in RL.normalize(rails, AS_OF).collect():
        got.setdefault(r.message_id, r)
    for r in rails.collect():
        obj, err = pr.parse(r.data)
        rail = obj.get("payment_type") if err is None else None
        rail = rail.upper() if isinstance(rail, str) else None
        spec = RL.NORMALISERS.get(rail)
        ok = spec is not None
        if ok:
            needed = ["customer_id", "amount", spec["id"], *spec["sender"], *spec["receiver"]]
            ok = all(obj.get(f) is not None for f in needed) and pr.numeric(obj["amount"]) is not None
            if ok and rail == "WIRE" and "currency" in obj and obj["currency"] is None:
                ok = False
        assert (r.message_id in got) == ok, r.message_id
        if ok:
            row = got[r.message_id]
            assert row.transaction_id == str(obj[spec["id"]])
            assert row.sender_account == f"{obj[spec['sender'][0]]}:{obj[spec['sender'][1]]}"
            assert row.currency == (obj.get("currency", "USD") if rail == "WIRE" else "USD")
            meta = json.loads(row.metadata)
            assert meta["customer_type"] == obj.get("customer_type", "INDIVIDUAL")
            if rail == "RTP":
                assert meta["settlement_speed"] == obj.get("settlement_speed", "INSTANT")


def test_memo_word_count(rails):
    want = collections.Counter()
    for r in rails.collect():
        obj, err = pr.parse(r.data)
        if err is None and isinstance(obj.get("memo"), str):
            want.update(w.lower() for w in obj["memo"].split())
    got = {r.word: r["count"] for r in A.word_count(RL.memos(rails), "memo").collect()}
    assert got == dict(want)


def test_word_count_of_memos(spark):
    df = spark.createDataFrame([("Invoice 88 rent",), ("RENT may",), (None,), ("invoice",)], "memo string")
    got = {r.word: r["count"] for r in A.word_count(df, "memo").collect()}
    assert (got["invoice"], got["rent"], got["may"]) == (2, 2, 1)
    assert A.word_count(df.limit(0), "memo").count() == 0


def test_process_template_and_event_time(spark):
    df = _messages(spark, [b'{"timestamp": "2024-01-02T03:04:05Z", "v": 1}', b'{"timestamp": "bad"}', b'oops'])
    rows, errors = M.process(df, lambda p: p.select(F.col("_text").alias("t")), lambda r: r, AS_OF)
    assert rows.count() == 2 and errors.count() == 1
    times_ = {r.message_id: r.event_time for r in M.with_event_time(df).collect()}
    import datetime as dt
    assert times_["m000"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert times_["m001"] is None and times_["m002"] is None


def test_messages_round_trip(spark, tmp_path):
    from ledgerflow.sources import sinks
    df = spark.createDataFrame([("t1", 1.5, None), ("t2", 2.0, "x")], "transaction_id string, amount double, note string")
    path = str(tmp_path / "msgs")
    sinks.write_messages(df, path, id_column="transaction_id")
    back = {r.message_id: json.loads(bytes(r.data)) for r in spark.read.parquet(path).collect()}
    assert back == {"t1": {"transaction_id": "t1", "amount": 1.5, "note": None},
                    "t2": {"transaction_id": "t2", "amount": 2.0, "note": "x"}}


def test_dead_letter_text_repairs_invalid_utf8(spark):
    # Made-up byte sequences, each invalid UTF-8 in a different way.
    bad = [b'\xff\xfe', b'a\xe2\x82b', b'\xf0\x9f\x98', b'\xed\xa0\x80', b'\xc0\xaf{"a": 1}', b'ok\xe2(\xa1']
    got = sorted(r.raw_data for r in M.dead_letters(_messages(spark, bad), AS_OF).collect())
    assert got == sorted(b.decode("utf-8", "replace") for b in bad)


def test_monitor_reads_only_typed_metadata(spark):
    from ledgerflow.operators import aggregates as Agg
    # Made-up payments: integer and float retry counts, text processing times, broken metadata.
    rows = [("t1", 10.0, '{"retry_count": 3, "processing_time": 10, "channel": "web"}'),
            ("t2", 20.0, '{"retry_count": 3.0, "processing_time": "n/a", "region": "eu"}'),
            ("t3", 30.0, '{"retry_count": 1, "processing_time": 2.5, "channel": "api"} trailing'),
            ("t4", 40.0, None)]
    df = spark.createDataFrame([(t, "ACH", "C1", a, "USD", "COMPLETED", m) for t, a, m in rows],
                               "transaction_id string, payment_type string, customer_id string, amount double, "
                               "currency string, status string, metadata string")
    got = Agg.monitor_inputs(df).agg(*Agg.monitor_measures()).collect()[0]
    assert got.total_records == 4
    assert got.avg_retry_count == 3.0
    assert got.avg_processing_time == 10.0
    assert got.channels == "web" and got.regions == "eu"
