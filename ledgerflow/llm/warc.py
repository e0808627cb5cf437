"""WARC archives written and read by Spark.

An archive is a folder of files in the WARC format.  Long payloads are cut
into segments (a first record and its continuations) and all payloads carry
chunked transfer framing.  The writer ends a chunk inside any text that looks
like the start of a record, so a reader can cut files at record starts and
holds one record at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = b"WARC/1.1\r\n"
#: The longest chunk and the longest block of one record, in bytes.
CHUNK, SEGMENT = 1 << 13, 1 << 15
#: Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 0
#: Says that a revisit's payload equals the one it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def digest(payload: bytes) -> str:
    """The base32 SHA-1 by which archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def framed(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, with no record start inside."""
    out = []
    for k, part in enumerate(payload.split(MARK)):
        part = part if k == 0 else MARK[4:] + part
        part = part if k == payload.count(MARK) else part + MARK[:4]
        out += [b"%x\r\n%b\r\n" % (len(x), x) for at in range(0, len(part), CHUNK) if (x := part[at:at + CHUNK])]
    return b"".join(out) + b"0\r\n\r\n"


def unframed(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its length says")
        out.append(body[line + 2:at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return MARK + lines.encode() + b"\r\n" + block


def records(page: int, url: str | None, payload: bytes, name: str, response: int, date: str) -> Iterator[bytes]:
    """A page's records: a response in as many segments as it needs, or a revisit of an earlier response."""
    ident = f"<urn:page:{page}:{name}>"
    target = {"WARC-Date": date, "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page}")}
    content = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{name}"}
    if page != response:
        head = HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": ident, **target, **content, "WARC-Profile": SAME_PAYLOAD,
                       "WARC-Refers-To": f"<urn:page:{response}:{name}>"}, head)
        return
    block = HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + framed(payload)
    cuts = range(0, len(block), SEGMENT)
    for k, cut in enumerate(cuts, 1):
        own = ({"WARC-Type": "response", "WARC-Record-ID": ident, **target, **content} if k == 1 else
               {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{name}:{k}>", **target, "WARC-Segment-Origin-ID": ident})
        number = {"WARC-Segment-Number": k} if len(cuts) > 1 else {}
        last = {"WARC-Segment-Total-Length": len(block)} if number and k == len(cuts) else {}
        yield _record({**own, **number, **last}, block[cut:cut + SEGMENT])


def with_responses(pages: DataFrame) -> DataFrame:
    """One row per page_id and content: page_id, url, payload and ``response``, the page whose record has the payload.

    Which page that is follows from digests and page_ids alone.  Payloads are
    shuffled once, by digest and page_id, so the copies of one payload are spread over tasks.
    """
    url = F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string").alias("url")
    named = (pages.where("page_id is not null").select("page_id", url, F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
             .withColumn("name", F.sha1("payload")))
    keys = named.select("name", "page_id").distinct()
    first = keys.groupBy("name").agg(F.min("page_id").alias("response"))
    repeated = F.octet_length("payload") >= REVISIT_BYTES
    return (named.join(keys.join(first, "name"), ["name", "page_id"]).dropDuplicates(["name", "page_id"])
            .select("page_id", "url", "payload", F.when(repeated, F.col("response")).otherwise(F.col("page_id")).alias("response")))


def write_archive(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write ``page_id``, ``html`` and any ``url`` of every row as WARC records below ``path``, which must not exist.

    ``date`` is when the pages were fetched; the default is the time of writing.
    A page without a url is named by its page_id.
    A null html is an empty payload.  Of equal payloads that of the smallest
    page_id is stored and the others refer to it.  Rows without a page_id are
    left out, as no record can name them.  Rows that repeat both page_id and
    html are written once; a page_id with several htmls has a record for each.
    """
    placed = with_responses(pages)
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [r for page, url, payload, response in batch.itertuples(index=False)
                                           for r in records(page, url, payload, digest(payload), response, when)]})

    (placed.mapInPandas(made, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def _parsed(record: bytes) -> dict[str, object]:
    """A record's fields that reading needs, and its block, checked against its length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower().decode(): v.decode() for k, v in FIELD.findall(head + b"\r\n")}
    block = rest[:int(fields["content-length"])]
    if len(block) != int(fields["content-length"]):
        raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
    total = fields.get("warc-segment-total-length")
    return {"record_id": fields["warc-record-id"], "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
            "record_type": fields["warc-type"], "segment": int(fields.get("warc-segment-number", 0)),
            "total": int(total) if total else None, "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "refers_to": fields.get("warc-refers-to"), "block": block}


PARSED = ("record_id string, origin string, record_type string, segment int, total long, digest string, "
          "refers_to string, block binary")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive with whole blocks: record_id, record_type, digest, refers_to, block.

    Continuations are gathered by the record they continue and joined in the
    order of their numbers; the job fails if the total length differs from the
    one stated.  Records in one piece aren't shuffled.  Blocks must not hold
    the line that starts a record, which ``write_archive`` ensures.
    """
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_parsed(x) for x in batch["value"]], columns=[c.split()[0] for c in PARSED.split(", ")])

    pieces = (spark.read.option("lineSep", MARK.decode()).text(path).where("value <> ''")
              .select(F.col("value").cast("binary").alias("value")).mapInPandas(parsed, PARSED))
    first = lambda c: F.max(F.when(F.col("record_id") == F.col("origin"), F.col(c))).alias(c)
    block = F.expr("aggregate(array_sort(collect_list(struct(segment, block))), X'', (a, x) -> a || x.block)")
    joined = (pieces.where("segment > 0").groupBy("origin")
              .agg(first("record_type"), first("digest"), first("refers_to"), block.alias("block"), F.max("total").alias("total"))
              .withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(
                  F.raise_error(F.concat(F.lit("segments are missing of "), "origin")).cast("binary"))))
    columns = ("record_type", "digest", "refers_to", "block")
    return (pieces.where("segment = 0").select("record_id", *columns)
            .union(joined.select(F.col("origin").alias("record_id"), *columns)))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Of a response, length and digest are those of the decoded payload, and the
    job fails if the digest isn't the one stated.  A revisit has no payload of
    its own and gives what its headers say.
    """
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda ident: int(ident.split(":")[2])
        for batch in batches:
            rows = []
            for ident, kind, name, refers, block in batch.itertuples(index=False):
                head, _, body = block.partition(b"\r\n\r\n")
                if kind == "revisit":
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    rows.append((number(ident), size, name, kind, number(refers), None))
                    continue
                payload = unframed(body)
                if digest(payload) != name:
                    raise ValueError(f"the payload of {ident} isn't what its digest says")
                rows.append((number(ident), len(payload), name, kind, None, payload))
            yield pd.DataFrame(rows, columns=names, dtype=object)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return (read_records(spark, path).select("record_id", "record_type", "digest", "refers_to", "block")
            .mapInPandas(decoded, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to long, payload binary"))
