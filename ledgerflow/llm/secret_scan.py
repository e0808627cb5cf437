"""Secrets in texts, also below layers of encoding.

A worklist starts with the text itself.  Each layer is searched, and whatever
is encoded in it is unwrapped to new layers: URL and Unicode escapes, base64,
and compressed data inside base64.  A layer that was seen before at the same
place is dropped, so the work ends even if an encoding leads back to itself.
Every character of a layer knows the part of the text that it comes from, and
so does every secret.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What to look for, in the order in which findings at one place are listed: the pattern, and the group whose length counts.
KINDS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
#: Words of which an assignment has one; most texts have none and need no search.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Escapes by layer name: pattern, its mark, characters and bytes of one unit, and how the bytes make text.
ESCAPES = (
    ("url", re.compile("(?:%[0-9A-Fa-f]{2})+"), "%", 3, 1, ("utf-8", "surrogateescape")),
    ("unicode", re.compile(r"(?:\\u[0-9A-Fa-f]{4})+"), r"\u", 6, 2, ("utf-16-be", "surrogatepass")),
    ("unicode", re.compile(r"(?:\\x[0-9A-Fa-f]{2})+"), r"\x", 4, 1, ("utf-8", "surrogateescape")),
)
BASE64 = re.compile("[A-Za-z0-9+/_-]{16,}")
#: Compressed data by its first bytes.
FORMATS: tuple[tuple[str, bytes, Callable[[bytes], io.IOBase]], ...] = (
    ("gzip", b"\x1f\x8b", lambda data: gzip.GzipFile(fileobj=io.BytesIO(data))),
    ("bzip2", b"BZh", lambda data: bz2.BZ2File(io.BytesIO(data))),
    ("xz", b"\xfd7zXZ\x00", lambda data: lzma.LZMAFile(io.BytesIO(data))),
)
#: Compressed data that grows beyond this many bytes isn't opened; the document says so in ``unread``.
MOST_BYTES = 1 << 23
#: Texts of one batch, so that few long ones are held at once.
TEXTS = 256

FOUND = "array<struct<kind: string, start: int, end: int, layer: string>>"


class Layer(NamedTuple):
    text: str
    #: For each character the part of the document it comes from; none if the layer is the document.
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    path: str = ""

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start:end].min()), int(self.ends[start:end].max()))

    def origins(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where parts of this layer come from; ``ends`` are the places of last characters."""
        return (starts, ends + 1) if self.starts is None else (self.starts[starts], self.ends[ends])

    def below(self, name: str, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        return Layer(text, *self.origins(starts, ends), f"{self.path}/{name}".lstrip("/"))


def unescaped(layer: Layer, name: str, pattern: re.Pattern, mark: str, width: int, unit: int, codec: tuple[str, str]) -> Iterator[Layer]:
    """The layer with all escapes of one sort replaced, if it has any."""
    texts, starts, ends, at = [], [], [], 0
    if mark not in layer.text:
        return
    for run in pattern.finditer(layer.text):
        text = bytes.fromhex(run[0].replace(mark, "")).decode(*codec)
        until = np.cumsum([len(c.encode(*codec)) // unit for c in text])
        plain = np.arange(at, run.start())
        texts += [layer.text[at:run.start()], text]
        starts += [plain, run.start() + width * np.concatenate([[0], until[:-1]])]
        ends += [plain, run.start() + width * until - 1]
        at = run.end()
    if texts:
        plain = np.arange(at, len(layer.text))
        yield layer.below(name, "".join([*texts, layer.text[at:]]), *(np.concatenate([*x, plain]).astype(np.int64) for x in (starts, ends)))


def inflated(data: bytes) -> tuple[str, bytes] | None:
    """The format and content of compressed data; raises OverflowError if it is too long."""
    try:
        for name, mark, opened in FORMATS:
            if data.startswith(mark):
                found = opened(data).read(MOST_BYTES + 1)
                break
        else:
            if len(data) < 2 or data[0] != 0x78 or (data[0] * 256 + data[1]) % 31:
                return None
            name, found = "zlib", zlib.decompressobj().decompress(data, MOST_BYTES + 1)
    except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
        return None
    if len(found) > MOST_BYTES:
        raise OverflowError
    return name, found


def as_text(data: bytes) -> str | None:
    """Data as text, if it is text: UTF-8 without control characters but white space."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and not re.search("[\x00-\x08\x0e-\x1f\x7f]", text) else None


def from_base64(layer: Layer) -> Iterator[Layer | None]:
    """A layer for each base64 run that holds text, compressed or not; None for each that is too long to open."""
    for run in BASE64.finditer(layer.text):
        size = len(run[0]) - (len(run[0]) % 4 == 1)
        data = base64.b64decode(run[0][:size].translate({45: "+", 95: "/"}) + "=" * (-size % 4))
        name, seen, whole = "base64", set(), False
        try:
            while data not in seen and (opened := inflated(data)):
                seen.add(data)
                name, data, whole = f"{name}/{opened[0]}", opened[1], True
        except OverflowError:
            yield None
            continue
        if (text := as_text(data)) is None:
            continue
        if whole:
            starts, ends = np.broadcast_to(run.start(), len(text)), np.broadcast_to(run.end() - 1, len(text))
        else:
            until = np.cumsum([len(c.encode()) for c in text])
            starts = run.start() + np.concatenate([[0], until[:-1]]) * 4 // 3
            ends = run.start() + (until * 4 + 2) // 3 - 1
        yield layer.below(name, text, starts, ends)


def matches(layer: Layer) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in a layer, by places in the layer."""
    small = layer.text.lower()
    for kind, (pattern, group, least) in KINDS.items():
        if kind != "assign" or any(name in small for name in NAMES):
            for found in pattern.finditer(layer.text):
                if len(found[group]) >= least:
                    yield kind, *found.span()


def secrets(text: str | None) -> tuple[list[tuple[str, int, int, str]], int]:
    """(kind, start, end, layer) of all secrets in a text, and how many compressed parts were too long to open."""
    work, seen, found, unread = [Layer(text or "")], set(), {}, set()
    order = list(KINDS)
    while work:
        layer = work.pop(0)
        if not layer.text:
            continue
        key = layer.text, layer.span(0, len(layer.text))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in matches(layer):
            found.setdefault((*layer.span(start, end), order.index(kind)), layer.path)
        for escape in ESCAPES:
            work += unescaped(layer, *escape)
        for below in from_base64(layer):
            if below is None:
                unread.add(key)
            else:
                work.append(below)
    return [(order[kind], start, end, found[start, end, kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2], x[1]))], len(unread)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``secrets`` and ``unread`` for every row of ``documents``.

    ``secrets`` lists kind, start, end (code points, end exclusive) and layer,
    such as ``url/base64``, which is empty for a secret that stands in the text
    as it is.  A secret in several layers is listed once for each
    place, with the layer found first.  A null text is empty, and rows that repeat
    a doc_id are scanned each for itself.  An empty table gives no rows.  ``unread`` counts the layers with compressed data that
    grows beyond ``MOST_BYTES``.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.iloc[at:at + TEXTS]
                rows = [secrets(text) for text in some["text"]]
                yield pd.DataFrame({"doc_id": some["doc_id"], "unread": [r[1] for r in rows], "secrets": [
                    [dict(zip(("kind", "start", "end", "layer"), found)) for found in r[0]] for r in rows]})

    return documents.select("doc_id", F.col(text).alias("text")).mapInPandas(scanned, f"doc_id long, unread int, secrets {FOUND}")


def listed(found: Column) -> Column:
    """Secrets as text: kind:start:end, between commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per document how many secrets of each kind stand in plain text, a digest of their places, and the places of all secrets."""
    plain = F.filter("secrets", lambda s: s["layer"] == "")
    count = lambda kind: F.size(F.filter("secrets", lambda s: (s["layer"] == "") & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return find_secrets(documents).select("doc_id", *(count(kind) for kind in KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                                          listed(F.col("secrets")).alias("spans"), "unread")
