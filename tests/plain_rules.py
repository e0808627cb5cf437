"""Plain-Python statements of the message rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WIRE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


class _Reject(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("repeated key")
    return dict(pairs)


def _constant(name):
    raise _Reject(name)


def strict_loads(text: str):
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)


def parse(data: bytes):
    """(object, error_type) of a raw payload."""
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None, "invalid_utf8"
    try:
        value = strict_loads(text)
    except ValueError:
        return None, "invalid_json"
    if not isinstance(value, dict):
        return None, "not_object"
    return value, None


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def numeric(v):
    if is_number(v):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def wire_time(v):
    if not isinstance(v, str) or not WIRE.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def event_time(v):
    t = wire_time(v)
    if t is not None or not isinstance(v, str) or not ISO.fullmatch(v):
        return t
    try:
        parsed = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def object_text(v):
    if not isinstance(v, str):
        return None
    try:
        inner = strict_loads(v)
    except ValueError:
        return None
    return inner if isinstance(inner, dict) else None


def category(obj, error) -> str:
    fields = ["transaction_id", "payment_type", "customer_id", "amount", "currency", "sender_account",
              "receiver_account", "timestamp", "status", "metadata"]
    if error:
        return error
    if any(k not in obj for k in fields):
        return "missing_field"
    if any(obj[k] is None for k in fields):
        return "null_field"
    if numeric(obj["amount"]) is None:
        return "bad_amount"
    if wire_time(obj["timestamp"]) is None:
        return "bad_timestamp"
    if object_text(obj["metadata"]) is None:
        return "bad_metadata"
    if any(not isinstance(obj[k], str) for k in ["transaction_id", "payment_type", "customer_id", "currency",
                                                 "sender_account", "receiver_account", "status"]):
        return "bad_field"
    return "accepted"


def amount_category(a: float) -> str:
    return "small" if a < 100 else "medium" if a < 1000 else "large"


def cents(a: float) -> int:
    return int(math.trunc(a * 100.0))
