"""Reshaping payments into wide-column cells and keyed copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as js
from ledgerflow.functions import money, times
from ledgerflow.functions.keys import join_parts, time_part_text

# Row-key layouts of the normalised payment copies: layout name and key parts.
STORAGE_LAYOUTS = {
    "customer_time_type": ["customer_id", "time", "payment_type"],
    "customer_time": ["customer_id", "time"],
    "time_customer": ["time", "customer_id"],
    "transaction": ["transaction_id"],
    "customer_type": ["customer_id", "payment_type"],
}

# Row-key layouts of the bulk (nested) payment tables.
BULK_LAYOUTS = {
    "payments_by_customer": ["customer", "time", "type"],
    "payments_by_date": ["time", "type", "customer"],
    "payments_by_transaction": ["id", "customer", "time"],
    "payments_by_id": ["id"],
    "payments_by_id_date": ["id", "time"],
}


def _cell(family: str, qualifier: str, value: Column) -> Column:
    return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                    value.cast("string").alias("value"))


def storage_fanout(df: DataFrame) -> DataFrame:
    """Five differently keyed copies of each payment: (layout, row_key) plus all columns."""
    parts = {"customer_id": F.col("customer_id"), "payment_type": F.col("payment_type"),
             "transaction_id": F.col("transaction_id"), "time": time_part_text(F.col("timestamp"))}
    keys = F.array(*[F.struct(F.lit(name).alias("layout"), join_parts(*[parts[p] for p in spec]).alias("row_key"))
                     for name, spec in STORAGE_LAYOUTS.items()])
    return df.select(F.inline(keys), "*").where(F.col("row_key").isNotNull())


# A number written with a zero fraction (32.0) is kept by the parser as a
# DECIMAL with scale 0; up to 16 digits its JSON text is the integer and ".0".
_ZERO_FRACTION = r"^DECIMAL\(([1-9]|1[0-6]),0\)$"


def json_text(v: Column) -> Column:
    """A JSON value as cell text: strings as they are, null as no value, others as compact JSON."""
    k = F.schema_of_variant(v)
    return (F.when(k == "STRING", v.cast("string"))
            .when(k == "VOID", F.lit(None).cast("string"))
            .when(k.rlike(_ZERO_FRACTION), F.concat(F.to_json(v), F.lit(".0")))
            .otherwise(F.to_json(v)))


def payments_to_cells(df: DataFrame) -> DataFrame:
    """One record per cell in the customer#time#type layout, time in epoch microseconds."""
    key = join_parts(F.col("customer_id"), time_part_text(F.col("timestamp")), F.col("payment_type"))
    df = js.with_json(df, "metadata", "_md_")
    info = [_cell("payment_info", "type", F.col("payment_type")),
            _cell("payment_info", "amount", money.money_text(F.col("amount"))),
            _cell("payment_info", "currency", F.col("currency")),
            _cell("payment_info", "status", F.col("status")),
            _cell("payment_info", "timestamp", F.date_format("timestamp", times.WIRE_TIME_FORMAT)),
            _cell("payment_info", "customer_id", F.col("customer_id")),
            _cell("payment_info", "transaction_id", F.col("transaction_id")),
            _cell("accounts", "sender", F.col("sender_account")),
            _cell("accounts", "receiver", F.col("receiver_account"))]
    meta_entries = F.map_entries(F.coalesce(js.as_map(F.col("_md_json")), F.create_map().cast("map<string,variant>")))
    meta_cells = F.transform(meta_entries, lambda e: F.struct(
        F.lit("metadata").alias("family"), e["key"].alias("qualifier"), json_text(e["value"]).alias("value")))
    cells = F.concat(F.array(*info), meta_cells)
    return (df.select("transaction_id", key.alias("row_key"), F.unix_micros("timestamp").alias("ts_micros"),
                      F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("transaction_id", "row_key", "family", "qualifier", "value", "ts_micros"))


def _bulk_parts() -> dict[str, Column]:
    return {"customer": F.col("parties.originator.party_id"),
            "time": times.key_time_text(F.col("payment_header.created_at")),
            "type": F.col("payment_header.payment_type"),
            "id": F.col("payment_header.payment_id")}


def bulk_row_keys(df: DataFrame) -> DataFrame:
    """(layout, row_key, payment_id) per layout for payments whose key parts are all present."""
    parts = _bulk_parts()
    keys = F.array(*[F.struct(F.lit(name).alias("layout"), join_parts(*[parts[p] for p in spec]).alias("row_key"))
                     for name, spec in BULK_LAYOUTS.items()])
    return (df.select(F.col("payment_header.payment_id").alias("payment_id"), F.inline(keys))
            .where(F.col("row_key").isNotNull()).select("layout", "row_key", "payment_id"))


def _bulk_cells() -> Column:
    h = "payment_header"
    header = [_cell(h, q, F.col(f"{h}.{q}")) for q in ("payment_id", "payment_type", "version")]
    header += [_cell(h, q, times.key_time_text(F.col(f"{h}.{q}"))) for q in ("created_at", "updated_at")]
    header.append(_cell(h, "status", F.col(f"{h}.status")))
    amount = [_cell("amount_info", "value", money.money_text(F.col("amount.value"))),
              _cell("amount_info", "currency", F.col("amount.currency"))]
    o = "parties.originator"
    account = F.col(f"{o}.account_info")
    account_json = F.when(account.isNotNull(), F.to_json(account, {"ignoreNullFields": "false"}))
    party = [_cell("party_info", "originator:party_id", F.col(f"{o}.party_id")),
             _cell("party_info", "originator:party_type", F.col(f"{o}.party_type")),
             _cell("party_info", "originator:account_info", account_json)]
    t = "type_specific_data"
    specific = [_cell("type_specific", "sec_code", F.col(f"{t}.sec_code")),
                _cell("type_specific", "addenda", F.when(F.col(f"{t}.addenda").isNotNull(),
                                                         F.to_json(F.col(f"{t}.addenda")))),
                _cell("type_specific", "message_type", F.col(f"{t}.message_type")),
                _cell("type_specific", "charges_instruction", F.col(f"{t}.charges_instruction"))]
    return F.array(*header, *amount, *party, *specific)


def bulk_to_cells(df: DataFrame) -> DataFrame:
    """Header, amount, party and type-specific cells of each nested payment, under payment_id."""
    return (df.where(F.col("payment_header.payment_id").isNotNull())
            .select(F.col("payment_header.payment_id").alias("payment_id"), F.inline(_bulk_cells()))
            .where(F.col("value").isNotNull()))


def bulk_layout_rows(df: DataFrame) -> DataFrame:
    """Each payment once per layout: (layout, row_key, payment_id, cells), its cells in one array."""
    parts = _bulk_parts()
    keys = F.array(*[F.struct(F.lit(name).alias("layout"), join_parts(*[parts[p] for p in spec]).alias("row_key"))
                     for name, spec in BULK_LAYOUTS.items()])
    cells = F.filter(_bulk_cells(), lambda cell: cell["value"].isNotNull())
    return df.select(F.col("payment_header.payment_id").alias("payment_id"), cells.alias("cells"), F.inline(keys)).where(F.col("row_key").isNotNull())
