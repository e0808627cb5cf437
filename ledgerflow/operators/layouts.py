"""Payment lookups over the five keyed cell layouts, and key decoding.

Every layout answers the same question - *this customer's payments of
these types in this time range* - and returns the same typed rows.  Where
the key starts with the customer or the time, the question first becomes a
row-key range, which the Parquet reader uses to skip row groups of a
key-ordered table; the key parts are then checked exactly.  Values come
from each column's newest version (greatest ts, then write_id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as js
from ledgerflow.functions import times
from ledgerflow.functions.keys import LAYOUTS, KEY_PARTS, key_part

OUTPUT = ["row_key", "payment_id", "customer_id", "event_time", "payment_type", "status", "amount", "currency"]

PAYMENT_ID = ("payment_header", "payment_id")
STATUS = ("payment_header", "status")
TYPE = ("payment_header", "payment_type")
CREATED = ("payment_header", "created_at")
AMOUNT = ("amount_info", "value")
CURRENCY = ("amount_info", "currency")
PARTY = ("party_info", "originator:party_id")


def _is(col: tuple[str, str]) -> Column:
    return (F.col("family") == col[0]) & (F.col("qualifier") == col[1])


def pivot_newest(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row_key with the newest value of each named column.

    A single aggregation keeps, per output column, the max of
    struct(ts, write_id, value) among its cells.  A stored row that lacks all
    of the columns has nulls.
    """
    aggs = [F.max(F.when(_is(col), F.struct("ts", "write_id", "value")))["value"].alias(name)
            for name, col in columns.items()]
    return cells.groupBy("row_key").agg(*aggs)


def _types_ok(col: Column, types: Sequence[str]) -> Column:
    return col.isin(list(types)) if types else F.lit(True)


def _time_ok(col: Column, start, end) -> Column:
    return times.in_range(col, start, end)


def _finish(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in OUTPUT[:-2]], F.col("amount").try_cast("double").alias("amount"),
                     "currency")


def by_customer(cells: DataFrame, customer: str, types: Sequence[str], start, end) -> DataFrame:
    """Layout customer#time#type."""
    s = times.utc(start).strftime("%Y-%m-%dT%H:%M:%S")
    e = times.utc(end).strftime("%Y-%m-%dT%H:%M:%S")
    rows = cells.where((F.col("table_name") == "payments_by_customer")
                       & (F.col("row_key") >= F.lit(f"{customer}#{s}"))
                       & (F.col("row_key") < F.lit(f"{customer}#{e}")))
    k = F.col("row_key")
    keyed = rows.withColumn("_c", key_part(k, 1)).withColumn("_t", times.parse_key_time(key_part(k, 2))) \
        .withColumn("_y", key_part(k, 3))
    keyed = keyed.where((F.col("_c") == customer) & _time_ok(F.col("_t"), start, end) & _types_ok(F.col("_y"), types))
    vals = pivot_newest(keyed, {"payment_id": PAYMENT_ID, "status": STATUS, "amount": AMOUNT, "currency": CURRENCY})
    return _finish(vals.select("*", key_part(k, 1).alias("customer_id"),
                               times.parse_key_time(key_part(k, 2)).alias("event_time"),
                               key_part(k, 3).alias("payment_type")))


def by_date(cells: DataFrame, customer: str, types: Sequence[str], start, end) -> DataFrame:
    """Layout time#type#customer; the customer is always checked."""
    s = times.utc(start).strftime("%Y-%m-%dT%H:%M:%S")
    e = times.utc(end).strftime("%Y-%m-%dT%H:%M:%S")
    rows = cells.where((F.col("table_name") == "payments_by_date")
                       & (F.col("row_key") >= F.lit(s)) & (F.col("row_key") < F.lit(e)))
    k = F.col("row_key")
    keyed = rows.where(_time_ok(times.parse_key_time(key_part(k, 1)), start, end)
                       & _types_ok(key_part(k, 2), types) & (key_part(k, 3) == customer))
    vals = pivot_newest(keyed, {"payment_id": PAYMENT_ID, "status": STATUS, "amount": AMOUNT, "currency": CURRENCY})
    return _finish(vals.select("*", key_part(k, 3).alias("customer_id"),
                               times.parse_key_time(key_part(k, 1)).alias("event_time"),
                               key_part(k, 2).alias("payment_type")))


def by_transaction(cells: DataFrame, customer: str, types: Sequence[str], start, end) -> DataFrame:
    """Layout id#customer#time; the type is a cell value."""
    k = F.col("row_key")
    rows = cells.where((F.col("table_name") == "payments_by_transaction")
                       & (key_part(k, 2) == customer)
                       & _time_ok(times.parse_key_time(key_part(k, 3)), start, end))
    vals = pivot_newest(rows, {"payment_type": TYPE, "status": STATUS, "amount": AMOUNT, "currency": CURRENCY})
    vals = vals.where(_types_ok(F.col("payment_type"), types))
    return _finish(vals.select("*", key_part(k, 1).alias("payment_id"), key_part(k, 2).alias("customer_id"),
                               times.parse_key_time(key_part(k, 3)).alias("event_time")))


def _ever_of(rows: DataFrame, customer: str) -> DataFrame:
    """All cells of the stored rows that named ``customer`` in any version, so that only those are put together."""
    return rows.join(rows.where(_is(PARTY) & (F.col("value") == customer)).select("row_key").distinct(), "row_key", "left_semi")


def by_id(cells: DataFrame, customer: str, types: Sequence[str], start, end) -> DataFrame:
    """Layout id: customer, type and time are all cell values."""
    rows = _ever_of(cells.where(F.col("table_name") == "payments_by_id"), customer)
    vals = pivot_newest(rows, {"customer_id": PARTY, "created": CREATED, "payment_type": TYPE,
                               "status": STATUS, "amount": AMOUNT, "currency": CURRENCY})
    vals = vals.withColumn("event_time", times.parse_key_time(F.col("created")))
    vals = vals.where((F.col("customer_id") == customer) & _time_ok(F.col("event_time"), start, end)
                      & _types_ok(F.col("payment_type"), types))
    return _finish(vals.withColumn("payment_id", F.col("row_key")))


def by_id_date(cells: DataFrame, customer: str, types: Sequence[str], start, end) -> DataFrame:
    """Layout id#time: the time from the key, customer and type from cells."""
    k = F.col("row_key")
    rows = cells.where((F.col("table_name") == "payments_by_id_date") & k.contains("#")
                       & _time_ok(times.parse_key_time(key_part(k, 2)), start, end))
    vals = pivot_newest(_ever_of(rows, customer), {"customer_id": PARTY, "payment_type": TYPE,
                               "status": STATUS, "amount": AMOUNT, "currency": CURRENCY})
    vals = vals.where((F.col("customer_id") == customer) & _types_ok(F.col("payment_type"), types))
    return _finish(vals.select("*", key_part(k, 1).alias("payment_id"),
                               times.parse_key_time(key_part(k, 2)).alias("event_time")))


def split_row_keys(cells: DataFrame) -> DataFrame:
    """Key parts of each distinct stored row, by its table's layout."""
    rows = cells.select("table_name", "row_key").distinct()
    k = F.col("row_key")
    out = [F.col("table_name"), k]
    for part in KEY_PARTS:
        expr = F.lit(None).cast("string")
        for table, parts in LAYOUTS.items():
            if part in parts:
                expr = F.when(F.col("table_name") == table, key_part(k, parts.index(part) + 1)).otherwise(expr)
        out.append(expr.alias(part))
    return rows.select(*out)


def decode_json_cells(cells: DataFrame) -> DataFrame:
    """Newest cells, decoded JSON cells and key parts of the id#customer#time layout."""
    rows = cells.where(F.col("table_name") == "payments_by_transaction")
    vals = pivot_newest(rows, {"payment_type": TYPE, "status": STATUS, "amount": AMOUNT,
                               "currency": CURRENCY, "account": ("party_info", "originator:account_info"),
                               "addenda_text": ("type_specific", "addenda")})
    account = js.object_of_text(F.col("account"))
    routing = js.field(account, "routing_info")
    addenda = js.parse_strict(F.col("addenda_text"))
    k = F.col("row_key")
    return vals.select(
        "row_key",
        key_part(k, 1).alias("transaction_id"), key_part(k, 2).alias("customer_id"),
        key_part(k, 3).alias("created_at"),
        "payment_type", "status", F.col("amount").try_cast("double").alias("amount"), "currency",
        js.string_value(js.field(account, "account_id")).alias("account_id"),
        js.string_value(js.field(routing, "type")).alias("routing_type"),
        js.string_value(js.field(routing, "value")).alias("routing_value"),
        F.when(js.kind(addenda).startswith("ARRAY"),
               F.try_variant_get(addenda, "$", "array<string>")).alias("addenda"))


def current_payment_state(cells: DataFrame) -> DataFrame:
    """Newest transaction values of each stream-state row, with its key parts."""
    rows = cells.where(F.col("table_name") == "payment_state")
    vals = pivot_newest(rows, {"transaction_id": ("transaction_info", "transaction_id"),
                               "amount": ("transaction_info", "amount"),
                               "currency": ("transaction_info", "currency"),
                               "status": ("transaction_info", "status"),
                               "amount_category": ("metadata", "payment_analysis:amount_category")})
    k = F.col("row_key")
    return vals.select("row_key", key_part(k, 1).alias("customer_id"),
                       times.parse_key_time(key_part(k, 2)).alias("event_time"),
                       key_part(k, 3).alias("payment_type"), "transaction_id",
                       F.col("amount").try_cast("double").alias("amount"), "currency", "status", "amount_category")
