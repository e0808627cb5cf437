"""Secrets in plain and encoded texts.  All credentials here are made up for the tests."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from ledgerflow.llm import secret_scan

LINE = "password = hunter2hunter"


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def percent(text):
    return "".join(f"%{byte:02X}" for byte in text.encode())


@pytest.mark.parametrize("wrapped, layer", [
    (LINE, ""), (percent(LINE), "url"), (percent(percent(LINE)), "url/url"), ("".join(f"\\u{ord(c):04x}" for c in LINE), "unicode"),
    (b64(LINE), "base64"), (b64(b64(LINE)), "base64/base64"), (b64(gzip.compress(LINE.encode())), "base64/gzip"),
    (b64(zlib.compress(gzip.compress(LINE.encode()))), "base64/zlib/gzip"), (percent(b64(gzip.compress(b64(LINE).encode()))), "url/base64/gzip/base64")])
def test_layers_are_unwrapped_and_mapped(wrapped, layer):
    text = f"é 😀 {wrapped} end"
    found, unread = secret_scan.secrets(text)
    assert unread == 0 and [(kind, where) for kind, _, _, where in found] == [("assign", layer)]
    start, end = found[0][1:3]
    assert re.sub("(=|%3D)+$", "", text[start:end]) == re.sub("(=|%3D)+$", "", wrapped)


def test_part_of_a_layer_is_mapped_to_its_letters():
    text = "see " + b64("a note, then " + LINE)
    (_, start, end, _), = secret_scan.secrets(text)[0]
    assert start == 4 + 13 * 4 // 3 and end == len(text.rstrip("="))


def test_an_encoding_that_leads_back_to_itself_ends(monkeypatch):
    # Stands for compressed data that contains itself.
    monkeypatch.setattr(secret_scan, "inflated", lambda data: ("loop", data[::-1]))
    assert secret_scan.secrets(b64(LINE))[1] == 0


def test_long_compressed_data_is_reported(monkeypatch):
    monkeypatch.setattr(secret_scan, "MOST_BYTES", 1000)
    assert secret_scan.secrets(b64(gzip.compress(b"0" * 1001))) == ([], 1)
    assert secret_scan.secrets(b64(gzip.compress(LINE.encode() + b" " * 900)))[1] == 0


def plain_spans(text):
    """The unencoded secrets, by the patterns as they are stated."""
    patterns = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
                ("access", "AKIA[A-Z0-9]+", 0, 20, 0), ("hex", "[0-9a-f]+", 0, 24, 0)]
    spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, least, flags) in enumerate(patterns)
             for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [name for _, _, name in sorted(spans)]


def test_table(spark):
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"TOKEN: '{digits}' {key} x", "secret: token: abcdefg", f"{key}Z {key[:-1]}", "ſecret=abcdefgh pass\nword=1", None, "",
             f"{LINE}\n" * 3 + "word " * 100_000 + digits, f"{LINE} {b64(LINE)}"]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, LINE, None)]
    found = secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert len(found) == len(rows)
    for (doc_id, text, _), row in zip(sorted(rows, key=str), sorted(found, key=lambda r: str((r.doc_id, texts[r.doc_id] if r.doc_id is not None else LINE, "")))):
        spans = plain_spans(text or "")
        assert row.doc_id == doc_id and row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        assert set(spans) <= set(row.spans.split(",") if row.spans else [])
    assert secret_scan.secret_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
