"""Raw payment messages: parse, route dead letters, validate and enrich.

A message is ``(message_id, data binary, attributes, publish_time)``.  The
payload is decoded and parsed once per row in staged columns (see
``functions.json.with_json``); every check then reads typed field columns,
so the whole chain stays inside the JVM and each payload is parsed once.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as js
from ledgerflow.functions import money, times

PIPELINE_VERSION = "1.0"
PROCESSOR_VERSION = "1.0.0"

# Keys a raw message must hold before it is worth processing at all.
REQUIRED_KEYS = ["transaction_id", "payment_type", "amount", "currency", "timestamp", "status"]
# String fields of a canonical payment message.
STRING_FIELDS = ["transaction_id", "payment_type", "customer_id", "currency",
                 "sender_account", "receiver_account", "status"]
# Fields checked, in order, on the way into the enriched warehouse.
QUALITY_FIELDS = ["transaction_id", "payment_type", "customer_id", "amount", "currency",
                  "sender_account", "receiver_account", "timestamp", "status", "metadata"]
PAYMENT_FIELDS = QUALITY_FIELDS + ["error_message"]

TEXT, JSON, ERROR = "_text", "_json", "_error"
F_ = js.Fields("_f_")
M_ = js.Fields("_m_")


def any_of(conds) -> Column:
    return functools.reduce(lambda a, b: a | b, conds)


def all_of(conds) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def parsed(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the decoded text, the parsed object, the parse error and field columns."""
    out = js.with_json(df.withColumn(TEXT, js.decode(F.col("data"))), TEXT, "_")
    if keys:
        out = js.with_fields(out, JSON, keys, "_f_")
    return out


def with_metadata(df: DataFrame) -> DataFrame:
    """Parse the ``metadata`` string field as a nested JSON object (``_md_json``)."""
    return js.with_json(df.withColumn("_md_text", F_.string("metadata")), "_md_text", "_md_")


def parse_messages(df: DataFrame, as_of) -> DataFrame:
    """Every row, with the decoded payload or the reason it cannot be parsed."""
    ok = F.col(ERROR).isNull()
    return parsed(df).select(
        "message_id", "publish_time",
        F.when(ok, F.col(TEXT)).alias("payload"),
        F.col(ERROR).alias("error_type"),
        times.ts_lit(as_of).alias("processing_timestamp"),
        F.when(ok, F.lit(PIPELINE_VERSION)).alias("pipeline_version"))


def _error_rows(df: DataFrame, reason: Column, as_of) -> DataFrame:
    raw = F.col("_raw") if "_raw" in df.columns else js.repaired_text(F.col("data"))
    return df.select(reason.alias("error_type"),
                     F.coalesce(js.error_message(reason), F.concat(F.lit("rejected: "), reason)).alias("error_message"),
                     raw.alias("raw_data"),
                     times.ts_lit(as_of).alias("timestamp"))


def _raw_if(rejected: Column) -> Column:
    """The payload text, kept only for rejected rows (the error table needs it; accepted rows do not)."""
    return F.when(rejected, js.repaired_text(F.col("data"))).alias("_raw")


def dead_letters(df: DataFrame, as_of) -> DataFrame:
    """Unparseable rows in the four-column error-table shape."""
    p = parsed(df)
    return _error_rows(p.where(F.col(ERROR).isNotNull()), F.col(ERROR), as_of)


def require_keys(df: DataFrame, keys: Sequence[str] = tuple(REQUIRED_KEYS)) -> DataFrame:
    """Rows whose JSON object holds every key (any value, null included)."""
    p = parsed(df, keys)
    cond = F.col(ERROR).isNull() & all_of([F_.present(k) for k in keys])
    return p.where(cond).select("message_id", "publish_time", F.col(TEXT).alias("payload"))


def event_times(df: DataFrame) -> DataFrame:
    """Event time from the payload and how many milliseconds later it was published."""
    p = parsed(df, ["timestamp"])
    p = p.withColumn("event_time", times.parse_event_time(F_.string("timestamp")))
    return p.select("message_id", "publish_time", "event_time",
                    times.millis_between(F.col("event_time"), F.col("publish_time")).alias("delay_ms"))


def late_report(df: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """Per event day: distinct messages, those published late, and the worst delay."""
    distinct = df.dropDuplicates(["message_id"])
    timed = event_times(distinct).where(F.col("event_time").isNotNull())
    limit_ms = int(threshold.total_seconds() * 1000)
    return timed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("delay_ms") > limit_ms).alias("late_messages"),
        F.max("delay_ms").alias("max_delay_ms"))


def quality_category() -> Column:
    """The first check a parsed message fails on the way into the enriched warehouse."""
    return (F.when(F.col(ERROR).isNotNull(), F.col(ERROR))
            .when(any_of([~F_.present(k) for k in QUALITY_FIELDS]), F.lit("missing_field"))
            .when(any_of([F_.is_null(k) for k in QUALITY_FIELDS]), F.lit("null_field"))
            .when(F_.numeric("amount").isNull(), F.lit("bad_amount"))
            .when(times.parse_wire_time(F_.string("timestamp")).isNull(), F.lit("bad_timestamp"))
            .when(F.col("_md_json").isNull(), F.lit("bad_metadata"))
            .when(any_of([~F_.is_string(k) for k in STRING_FIELDS]), F.lit("bad_field"))
            .otherwise(F.lit("accepted")))


def quality_summary(df: DataFrame) -> DataFrame:
    p = with_metadata(parsed(df, QUALITY_FIELDS))
    return (p.select("message_id", quality_category().alias("category"))
            .groupBy("category").agg(F.count("*").alias("rows"), F.count_distinct("message_id").alias("messages")))


# -- enrichment ----------------------------------------------------------------

def analysis(amount: Column, sender: Column, receiver: Column) -> dict[str, Column]:
    return {
        "amount_category": money.amount_category(amount),
        "amount_cents": money.amount_cents(amount),
        "is_high_value": money.is_high_value(amount),
        "accounts_match": money.accounts_match(sender, receiver),
        "account_prefix": money.first3(sender),
        "is_internal": money.is_internal(sender, receiver),
    }


def merge_metadata(meta_obj: Column, additions: dict[str, Column]) -> Column:
    """JSON text of a metadata object with sections set (new keys win)."""
    names = list(additions)
    kept = F.map_filter(js.as_map(meta_obj), lambda k, v: ~k.isin(names))
    added = F.create_map(*[x for n in names for x in (F.lit(n), F.to_variant_object(additions[n]))])
    return F.to_json(F.map_concat(kept, added))


def _as_of_text(as_of) -> str:
    return times.utc(as_of).strftime("%Y-%m-%d %H:%M:%S")


def direct_checked(df: DataFrame, as_of) -> DataFrame:
    """Every message with its enriched warehouse columns and a reject reason (null when accepted)."""
    p = with_metadata(parsed(df, PAYMENT_FIELDS))
    amount = F_.numeric("amount")
    p = p.withColumn("_amount", amount).withColumn("_ts", times.parse_wire_time(F_.string("timestamp")))
    strings = {k: F_.string(k) for k in STRING_FIELDS}
    reason = (F.when(F.col(ERROR).isNotNull(), F.col(ERROR))
              .when(any_of([v.isNull() for v in strings.values()]), F.lit("bad_field"))
              .when(F.col("_amount").isNull(), F.lit("bad_amount"))
              .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
              .when(F.col("_md_json").isNull(), F.lit("bad_metadata")))
    a = analysis(F.col("_amount"), strings["sender_account"], strings["receiver_account"])
    as_of_ts = times.utc(as_of)
    additions = {
        "processing": F.struct(F.lit(_as_of_text(as_of)).alias("processed_timestamp"),
                               times.millis_between(F.col("_ts"), F.lit(as_of_ts)).alias("processing_delay_ms"),
                               F.lit(PROCESSOR_VERSION).alias("processor_version")),
        "payment_metrics": F.struct(*[a[k].alias(k) for k in ("amount_category", "amount_cents", "is_high_value")]),
        "account_analysis": F.struct(*[a[k].alias(k) for k in ("accounts_match", "account_prefix", "is_internal")]),
    }
    err = F.when(~F_.present("error_message"), F.lit("")).otherwise(F_.text("error_message"))
    p = p.withColumn("_reason", reason)
    return p.select(
        "message_id", _raw_if(F.col("_reason").isNotNull()), "publish_time",
        strings["transaction_id"].alias("transaction_id"), strings["payment_type"].alias("payment_type"),
        strings["customer_id"].alias("customer_id"), F.col("_amount").alias("amount"),
        strings["currency"].alias("currency"), strings["sender_account"].alias("sender_account"),
        strings["receiver_account"].alias("receiver_account"), F.col("_ts").alias("timestamp"),
        strings["status"].alias("status"), err.alias("error_message"),
        F.when(F.col("_reason").isNull(), merge_metadata(F.col("_md_json"), additions)).alias("metadata"),
        "_reason")


DIRECT_COLUMNS = ["message_id", "transaction_id", "payment_type", "customer_id", "amount", "currency",
                  "sender_account", "receiver_account", "timestamp", "status", "error_message", "metadata"]


def enrich_direct(df: DataFrame, as_of) -> DataFrame:
    """Validated canonical payments with processing, metrics and account sections merged into metadata."""
    return direct_checked(df, as_of).where(F.col("_reason").isNull()).select(*DIRECT_COLUMNS)


def direct_rejects(df: DataFrame, as_of) -> DataFrame:
    """Messages refused by ``enrich_direct``, in the error-table shape."""
    bad = direct_checked(df, as_of).where(F.col("_reason").isNotNull())
    return _error_rows(bad, F.col("_reason"), as_of)


def consolidated_checked(df: DataFrame, as_of, environment: str) -> DataFrame:
    """Every message with the enriched payment JSON, its section values and a reject reason."""
    p = with_metadata(parsed(df, PAYMENT_FIELDS))
    p = p.withColumn("_amount", F_.numeric("amount"))
    sender, receiver = F_.string("sender_account"), F_.string("receiver_account")
    reason = (F.when(F.col(ERROR).isNotNull(), F.col(ERROR))
              .when(F.col("_md_json").isNull(), F.lit("bad_metadata"))
              .when(F.col("_amount").isNull(), F.lit("bad_amount"))
              .when(sender.isNull() | receiver.isNull(), F.lit("bad_field")))
    a = analysis(F.col("_amount"), sender, receiver)
    sections = {
        "processing": {"processed_timestamp": F.lit(_as_of_text(as_of)),
                       "processor_version": F.lit(PROCESSOR_VERSION), "environment": F.lit(environment)},
        "payment_analysis": {k: a[k] for k in ("amount_category", "amount_cents", "is_high_value")},
        "account_analysis": {k: a[k] for k in ("accounts_match", "account_prefix", "is_internal")},
    }
    p = p.withColumn("_reason", reason).withColumn(
        "_sections", F.struct(*[F.struct(*[c.alias(k) for k, c in cols.items()]).alias(name)
                                for name, cols in sections.items()]))
    additions = {name: F.col(f"_sections.{name}") for name in sections}
    p = js.materialize(p, _new_meta=F.when(F.col("_reason").isNull(), merge_metadata(F.col("_md_json"), additions)))
    payment = F.to_json(F.map_concat(F.map_filter(js.as_map(F.col(JSON)), lambda k, v: k != "metadata"),
                                     F.create_map(F.lit("metadata"), F.col("_new_meta").cast("variant"))))
    return p.withColumn("payment", F.when(F.col("_reason").isNull(), payment))


def enrich_consolidated(df: DataFrame, as_of, environment: str = "development") -> DataFrame:
    """Each acceptable raw payment as JSON with processing, analysis and account sections in its metadata."""
    return consolidated_checked(df, as_of, environment).where(F.col("_reason").isNull()).select("message_id", "payment")


def consolidated_rejects(df: DataFrame, as_of, environment: str = "development") -> DataFrame:
    bad = consolidated_checked(df, as_of, environment).where(F.col("_reason").isNotNull())
    return _error_rows(bad, F.col("_reason"), as_of)


SECTION_KEYS = {
    "processing": ["processed_timestamp", "processor_version", "environment"],
    "payment_analysis": ["amount_category", "amount_cents", "is_high_value"],
    "account_analysis": ["accounts_match", "account_prefix", "is_internal"],
}
# Those of them that are booleans.
FLAGS = {"is_high_value", "accounts_match", "is_internal"}


def state_key() -> Column:
    """customer_id#timestamp (space as 'T')#payment_type, null unless all three are strings."""
    cust, ts, ptype = F_.string("customer_id"), F_.string("timestamp"), F_.string("payment_type")
    return F.concat(cust, F.lit("#"), F.regexp_replace(ts, " ", "T"), F.lit("#"), ptype)


def state_cells() -> Column:
    """Array of (family, qualifier, value) cells of an enriched payment; null values included.

    Values are text as the state table stores it: an amount as 598.6 or 1000.0, a boolean as True or False.
    """

    def cell(family: str, qualifier: str, value: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                        value.cast("string").alias("value"))

    cells = [cell("transaction_info", q, F_.render(q)) for q in ("transaction_id", "payment_type")]
    cells.append(cell("transaction_info", "amount", money.plain_text(F.col("_amount"))))
    cells += [cell("transaction_info", q, F_.render(q)) for q in ("currency", "timestamp", "status")]
    cells += [cell("account_info", q, F_.render(q)) for q in ("sender_account", "receiver_account", "customer_id")]
    for section, keys in SECTION_KEYS.items():
        for k in keys:
            value = F.col(f"_sections.{section}.{k}")
            cells.append(cell("metadata", f"{section}:{k}", F.initcap(value.cast("string")) if k in FLAGS else value))
    return F.array(*cells)


def cells_of_enriched(checked: DataFrame) -> DataFrame:
    """Stream-state cells (row_key, family, qualifier, value) of accepted consolidated rows."""
    keyed = checked.where(F.col("_reason").isNull()).withColumn("_key", state_key()).where(F.col("_key").isNotNull())
    return (keyed.select("message_id", F.col("_key").alias("row_key"), F.inline(state_cells()))
            .where(F.col("value").isNotNull()))


def fanout_rows(checked: DataFrame) -> DataFrame:
    """Plain columns for the three fan-out sinks: warehouse fields with their reject
    reason (``_reason``), whether enrichment succeeded, and the state key and cells."""
    enriched = F.col("_reason").isNull()
    out = checked.select(*_consolidated_columns(), enriched.alias("_enriched"),
                         F.when(enriched, state_key()).alias("_key"),
                         F.when(enriched, state_cells()).alias("_cells"))
    return out.withColumnRenamed("_wh_reason", "_reason")


def enriched_cells(df: DataFrame, as_of, environment: str = "development") -> DataFrame:
    """Wide-column cells of enriched payments under customer#time#type keys."""
    return cells_of_enriched(consolidated_checked(df, as_of, environment))


def validated_checked(df: DataFrame) -> DataFrame:
    """Every message as a warehouse row as sent, with a reject reason (null when accepted).

    Accepted: one strict JSON object whose seven text fields are non-null
    strings, whose amount is a non-null JSON number, whose timestamp is
    wire-format or ISO 8601 text, and whose error_message and metadata are
    strings, null or absent.  Other keys are ignored.
    """
    p = parsed(df, PAYMENT_FIELDS)
    p = p.withColumn("_ts", times.parse_event_time(F_.string("timestamp")))
    optional_ok = all_of([F_.is_null(k) | F_.is_string(k) for k in ("error_message", "metadata")])
    reason = (F.when(F.col(ERROR).isNotNull(), F.col(ERROR))
              .when(any_of([~F_.present(k) for k in REQUIRED_KEYS]), F.lit("missing_field"))
              .when(any_of([~F_.is_string(k) for k in STRING_FIELDS]), F.lit("bad_field"))
              .when(~F_.is_number("amount"), F.lit("bad_amount"))
              .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
              .when(~optional_ok, F.lit("bad_field")))
    return p.select("message_id", _raw_if(reason.isNotNull()), "publish_time",
                    *[F_.string(k).alias(k) for k in ("transaction_id", "payment_type", "customer_id")],
                    F_.number("amount").alias("amount"), F_.string("currency").alias("currency"),
                    F_.string("sender_account").alias("sender_account"),
                    F_.string("receiver_account").alias("receiver_account"),
                    F.col("_ts").alias("timestamp"), F_.string("status").alias("status"),
                    F_.string("error_message").alias("error_message"), F_.string("metadata").alias("metadata"),
                    reason.alias("_reason"))


def _consolidated_columns() -> list[Column]:
    ts = times.parse_wire_time(F_.string("timestamp"))
    reason = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
              .when(any_of([~F_.is_string(k) for k in STRING_FIELDS]), F.lit("bad_field"))
              .when(ts.isNull(), F.lit("bad_timestamp")))
    return [F.col("message_id"), _raw_if(reason.isNotNull()), F.col("publish_time"),
            *[F_.string(k).alias(k) for k in ("transaction_id", "payment_type", "customer_id")],
            F.col("_amount").alias("amount"), F_.string("currency").alias("currency"),
            F_.string("sender_account").alias("sender_account"),
            F_.string("receiver_account").alias("receiver_account"),
            ts.alias("timestamp"), F_.string("status").alias("status"),
            F_.text("error_message").alias("error_message"),
            F.col("_new_meta").alias("metadata"), reason.alias("_wh_reason")]


def consolidated_warehouse(checked: DataFrame) -> DataFrame:
    """Warehouse rows of consolidated-enriched messages, with a reason for those that do not fit.

    The seven text fields must be non-null strings, the amount numeric and
    the timestamp wire-format text; metadata is the enriched metadata.
    """
    return checked.select(*_consolidated_columns()).withColumnRenamed("_wh_reason", "_reason")


def process(df: DataFrame, transform, standardize, as_of) -> tuple[DataFrame, DataFrame]:
    """The message template: parse, split off errors, transform, drop empty results, standardise.

    ``transform`` maps the parsed rows (``_json`` holds the object) to zero
    or more rows; ``standardize`` shapes them into output rows.  Returns
    (rows, errors), the errors in the error-table shape.
    """
    p = parsed(df)
    errors = _error_rows(p.where(F.col(ERROR).isNotNull()), F.col(ERROR), as_of)
    rows = transform(p.where(F.col(ERROR).isNull()))
    rows = rows.dropna(how="all", subset=[c for c in rows.columns if not c.startswith("_") and c != "data"])
    return standardize(rows), errors


def with_event_time(df: DataFrame, column: str = "data", name: str = "event_time") -> DataFrame:
    """Event time taken from the payload's ``timestamp`` field (wire format or ISO 8601)."""
    p = parsed(df.withColumnRenamed(column, "data") if column != "data" else df, ["timestamp"])
    return p.withColumn(name, times.parse_event_time(F_.string("timestamp"))).select(*df.columns, name)
