"""Row keys: parts joined with '#', and their inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.times import KEY_TIME_FORMAT

SEPARATOR = "#"

# Layouts of the stored tables: the key parts, in order.
LAYOUTS = {
    "payments_by_customer": ["customer_id", "event_time", "payment_type"],
    "payments_by_date": ["event_time", "payment_type", "customer_id"],
    "payments_by_transaction": ["transaction_id", "customer_id", "event_time"],
    "payments_by_id": ["transaction_id"],
    "payments_by_id_date": ["transaction_id", "event_time"],
    "payment_state": ["customer_id", "event_time", "payment_type"],
}

KEY_PARTS = ["customer_id", "event_time", "payment_type", "transaction_id"]


def join_parts(*parts: Column) -> Column:
    """Join with '#'; any null part makes the key null (nothing is skipped)."""
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(part)
    return F.concat(*pieces)


def key_part(row_key: Column, index: int) -> Column:
    """The 1-based piece of a '#'-joined key, null when missing."""
    return F.try_element_at(F.split(row_key, SEPARATOR, -1), F.lit(index))


def time_part_text(ts: Column) -> Column:
    return F.date_format(ts, KEY_TIME_FORMAT)
