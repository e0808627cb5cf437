"""Reshaping jobs (payments and nested payments into cells, layout keys) against plain-Python rules."""

import collections
import datetime as dt
import decimal
import json
import os

import pytest

import plain_rules as pr
from ledgerflow.plans import tables

SCALES = ["sf0.001", "odd"]


def _rows(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).collect()


def _key_time(t):
    t = t.replace(tzinfo=None)
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return base if t.microsecond == 0 else f"{base}.{t.microsecond:06d}"


def _money(a):
    return str(decimal.Decimal(repr(a)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


def _compact(v):
    return json.dumps(v, separators=(",", ":"))


@pytest.mark.parametrize("scale", SCALES)
def test_payments_to_cells(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = collections.Counter((r.transaction_id, r.row_key, r.family, r.qualifier, r.value, r.ts_micros)
                              for r in tables.payments_to_cells(spark, root).collect())
    want = collections.Counter()
    for p in _rows(spark, root, "payments"):
        t = p.timestamp.replace(tzinfo=None)
        key = f"{p.customer_id}#{t.strftime('%Y-%m-%dT%H:%M:%S')}#{p.payment_type}"
        micros = int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + t.microsecond
        cells = [("payment_info", "type", p.payment_type), ("payment_info", "amount", _money(p.amount)),
                 ("payment_info", "currency", p.currency), ("payment_info", "status", p.status),
                 ("payment_info", "timestamp", t.strftime("%Y-%m-%d %H:%M:%S")),
                 ("payment_info", "customer_id", p.customer_id),
                 ("payment_info", "transaction_id", p.transaction_id),
                 ("accounts", "sender", p.sender_account), ("accounts", "receiver", p.receiver_account)]
        meta = pr.object_text(p.metadata) if p.metadata is not None else None
        for k, v in (meta or {}).items():
            if v is not None:
                cells.append(("metadata", k, v if isinstance(v, str) else _compact(v)))
        for fam, q, v in cells:
            if v is not None:
                want[(p.transaction_id, key, fam, q, v, micros)] += 1
    # Numbers written back as JSON text may differ in form (1e20 vs 1.0E20); compare them parsed.
    def norm(c):
        tx, key, fam, q, v, ts = c
        if fam == "metadata":
            try:
                v = json.loads(v) if not isinstance(v, str) or v[:1] in "-0123456789[{tfn" else v
            except ValueError:
                pass
        return (tx, key, fam, q, json.dumps(v, sort_keys=True) if not isinstance(v, str) else v, ts)
    assert collections.Counter(map(norm, got.elements())) == collections.Counter(map(norm, want.elements()))


@pytest.mark.parametrize("scale", SCALES)
def test_bulk_payments_to_cells(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = collections.Counter()
    for r in tables.bulk_payments_to_cells(spark, root).collect():
        v = r.value
        if r.qualifier in ("originator:account_info", "addenda"):
            v = json.dumps(json.loads(v), sort_keys=True)
        got[(r.payment_id, r.family, r.qualifier, v)] += 1
    want = collections.Counter()
    for p in _rows(spark, root, "bulk_payments"):
        h = p.payment_header
        if h is None or h.payment_id is None:
            continue
        cells = [("payment_header", q, getattr(h, q)) for q in ("payment_id", "payment_type", "version")]
        cells += [("payment_header", q, _key_time(getattr(h, q)) if getattr(h, q) is not None else None)
                  for q in ("created_at", "updated_at")]
        cells.append(("payment_header", "status", h.status))
        if p.amount is not None:
            cells += [("amount_info", "value", _money(p.amount.value) if p.amount.value is not None else None),
                      ("amount_info", "currency", p.amount.currency)]
        o = p.parties.originator if p.parties is not None else None
        if o is not None:
            cells += [("party_info", "originator:party_id", o.party_id),
                      ("party_info", "originator:party_type", o.party_type)]
            if o.account_info is not None:
                info = o.account_info.asDict(recursive=True)
                cells.append(("party_info", "originator:account_info", json.dumps(info, sort_keys=True)))
        t = p.type_specific_data
        if t is not None:
            cells += [("type_specific", "sec_code", t.sec_code),
                      ("type_specific", "addenda", json.dumps(list(t.addenda), sort_keys=True)
                       if t.addenda is not None else None),
                      ("type_specific", "message_type", t.message_type),
                      ("type_specific", "charges_instruction", t.charges_instruction)]
        for fam, q, v in cells:
            if v is not None:
                want[(h.payment_id, fam, q, v)] += 1
    assert got == want


def _shortest(amount):
    text = f"{decimal.Decimal(repr(amount)):f}"
    return text if "." in text else text + ".0"
