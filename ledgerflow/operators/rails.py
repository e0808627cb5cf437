"""ACH, wire and real-time payment (RTP) messages: validation and normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json as js
from ledgerflow.functions import times
from ledgerflow.operators.messages import ERROR, _error_rows, _raw_if, all_of, parsed

RAILS = ["ACH", "WIRE", "RTP"]

# Field registry used to validate rail messages: required and optional typed
# fields per rail (every rail also requires a float ``amount``).
REGISTRY = {
    "ACH": {
        "required": ["ach_transaction_id", "sender_routing_number", "sender_account_number",
                     "receiver_routing_number", "receiver_account_number"],
        "optional": ["sec_code", "memo", "company_entry_description"],
    },
    "WIRE": {
        "required": ["wire_id", "currency", "beneficiary_account", "beneficiary_bank_code",
                     "originator_account", "originator_bank_code"],
        "optional": ["correspondent_bank_code", "purpose_of_payment", "charges_details"],
    },
    "RTP": {
        "required": ["rtp_id", "currency", "creditor_account", "debtor_account", "settlement_date"],
        "optional": ["purpose_code", "remittance_information", "end_to_end_id"],
    },
}

# Where registry messages name the payment and its two sides: each a bank, if
# the rail names banks, and an account.
REGISTRY_SIDES = {
    "ACH": {"id": "ach_transaction_id",
            "sender": ["sender_routing_number", "sender_account_number"],
            "receiver": ["receiver_routing_number", "receiver_account_number"]},
    "WIRE": {"id": "wire_id",
             "sender": ["originator_bank_code", "originator_account"],
             "receiver": ["beneficiary_bank_code", "beneficiary_account"]},
    "RTP": {"id": "rtp_id", "sender": ["debtor_account"], "receiver": ["creditor_account"]},
}

# How the normaliser reads each rail: id field, the two (bank, account)
# pairs, and the rail-specific metadata fields.
NORMALISERS = {
    "ACH": {"id": "ach_transaction_id",
            "sender": ("sender_routing_number", "sender_account_number"),
            "receiver": ("receiver_routing_number", "receiver_account_number"),
            "metadata": ["sec_code", "memo", "company_entry_description"]},
    "WIRE": {"id": "wire_id",
             "sender": ("sender_bank_code", "sender_account"),
             "receiver": ("receiver_bank_code", "receiver_account"),
             "metadata": ["correspondent_bank", "purpose_code", "instruction_code"]},
    "RTP": {"id": "rtp_id",
            "sender": ("sender_bank_id", "sender_account"),
            "receiver": ("receiver_bank_id", "receiver_account"),
            "metadata": ["settlement_speed", "purpose", "remittance_info"]},
}
METADATA_DEFAULTS = {"settlement_speed": "INSTANT"}
DEFAULT_CUSTOMER_TYPE = "INDIVIDUAL"


ALL_FIELDS = sorted({"payment_type", "customer_id", "amount", "customer_type", "currency", "memo"}
                    | {f for spec in REGISTRY.values() for f in spec["required"] + spec["optional"]}
                    | {f for spec in NORMALISERS.values()
                       for f in [spec["id"], *spec["sender"], *spec["receiver"], *spec["metadata"]]})
F_ = js.Fields("_f_")


def parsed_rails(df: DataFrame) -> DataFrame:
    """Messages with their parsed payload, field columns and ``_rail`` (upper-cased type)."""
    p = parsed(df, ALL_FIELDS)
    return p.withColumn("_rail", F.upper(F_.string("payment_type")))


def violations(rail: Column) -> Column:
    """Sorted distinct 'missing:F' / 'type:F' problems, or ['unknown_rail']."""
    per_rail = F.array().cast("array<string>")
    for name, spec in REGISTRY.items():
        checks = [F.when(~F_.present("amount"), F.lit("missing:amount"))
                  .when(~F_.is_fraction("amount"), F.lit("type:amount"))]
        for f in spec["required"]:
            checks.append(F.when(~F_.present(f), F.lit(f"missing:{f}"))
                          .when(~F_.is_string(f), F.lit(f"type:{f}")))
        for f in spec["optional"]:
            checks.append(F.when(F_.present(f) & ~F_.is_string(f), F.lit(f"type:{f}")))
        found = F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda x: x.isNotNull())))
        per_rail = F.when(rail == name, found).otherwise(per_rail)
    return F.when(F.coalesce(rail.isin(list(REGISTRY)), F.lit(False)), per_rail).otherwise(
        F.array(F.lit("unknown_rail")))


def validate(df: DataFrame) -> DataFrame:
    """Registry check of every parseable rail message."""
    p = parsed_rails(df).where(F.col(ERROR).isNull())
    p = p.withColumn("_v", violations(F.col("_rail")))
    return p.select("message_id", F.col("_rail").alias("rail"), (F.size("_v") == 0).alias("valid"),
                    F.col("_v").alias("violations"))


def normalised_checked(df: DataFrame, as_of) -> DataFrame:
    """Every rail message with its canonical payment columns and a reject reason."""
    p = parsed_rails(df)
    rail = F.col("_rail")

    def pick(fn) -> Column:
        expr = F.lit(None)
        for name, spec in NORMALISERS.items():
            expr = F.when(rail == name, fn(name, spec)).otherwise(expr)
        return expr

    def required_ok(name: str, spec: dict) -> Column:
        fields = ["customer_id", "amount", spec["id"], *spec["sender"], *spec["receiver"]]
        return all_of([~F_.is_null(f) for f in fields])

    def account(pair) -> Column:
        return F.concat(F_.text(pair[0]), F.lit(":"), F_.text(pair[1]))

    def currency(name: str, spec: dict) -> Column:
        if name == "WIRE":
            return F.when(~F_.present("currency"), F.lit("USD")).otherwise(F_.text("currency"))
        return F.lit("USD")

    def metadata(name: str, spec: dict) -> Column:
        entries = []
        for f in spec["metadata"]:
            v = F_.value(f)
            if f in METADATA_DEFAULTS:
                v = F.when(v.isNull(), F.lit(METADATA_DEFAULTS[f]).cast("variant")).otherwise(v)
            entries += [F.lit(f), v]
        ct = F_.value("customer_type")
        entries += [F.lit("customer_type"),
                    F.when(ct.isNull(), F.lit(DEFAULT_CUSTOMER_TYPE).cast("variant")).otherwise(ct)]
        return F.to_json(F.create_map(*entries))

    p = p.withColumn("_amount", F_.numeric("amount")).withColumn("_currency", pick(currency).cast("string"))
    reason = (F.when(F.col(ERROR).isNotNull(), F.col(ERROR))
              .when(~F.coalesce(rail.isin(RAILS), F.lit(False)), F.lit("unknown_rail"))
              .when(~pick(required_ok), F.lit("missing_field"))
              .when(F.col("_amount").isNull(), F.lit("bad_amount"))
              .when(F.col("_currency").isNull(), F.lit("missing_field")))
    return p.select(
        "message_id", _raw_if(reason.isNotNull()),
        pick(lambda n, s: F_.text(s["id"])).cast("string").alias("transaction_id"),
        rail.alias("payment_type"),
        F_.text("customer_id").alias("customer_id"),
        F.col("_amount").alias("amount"),
        F.col("_currency").alias("currency"),
        pick(lambda n, s: account(s["sender"])).cast("string").alias("sender_account"),
        pick(lambda n, s: account(s["receiver"])).cast("string").alias("receiver_account"),
        times.ts_lit(as_of).alias("timestamp"),
        F.lit("PROCESSED").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        pick(metadata).cast("string").alias("metadata"),
        reason.alias("_reason"))


def standardised_checked(df: DataFrame, as_of) -> DataFrame:
    """Every rail message as a standard payment by the registry's field names, with ``_reason`` if it breaks the registry."""
    p = js.materialize(parsed_rails(df), _v=violations(F.col("_rail")))
    reason = F.coalesce(F.col(ERROR), F.when(F.size("_v") > 0, F.array_join("_v", ",")))

    def pick(fn) -> Column:
        return F.coalesce(*[F.when(F.col("_rail") == name, fn(name, sides)) for name, sides in REGISTRY_SIDES.items()])

    def others(name: str, sides: dict) -> Column:
        used = {sides["id"], "currency", *sides["sender"], *sides["receiver"]}
        fields = [f for f in REGISTRY[name]["required"] + REGISTRY[name]["optional"] if f not in used]
        return F.to_json(F.struct(*[F_.string(f).alias(f) for f in fields]))

    def side(which: str) -> Column:
        return pick(lambda name, sides: F.concat_ws(":", *[F_.string(f) for f in sides[which]]))

    return p.select(
        "message_id", _raw_if(reason.isNotNull()), pick(lambda name, sides: F_.string(sides["id"])).alias("transaction_id"),
        F.col("_rail").alias("payment_type"), F_.number("amount").alias("amount"),
        F.when(F.col("_rail") == "ACH", F.lit("USD")).otherwise(F_.string("currency")).alias("currency"),
        side("sender").alias("sender_account"), side("receiver").alias("receiver_account"),
        times.ts_lit(as_of).alias("timestamp"), F.lit("PROCESSED").alias("status"), pick(others).alias("metadata"), reason.alias("_reason"))


NORMALISED_COLUMNS = ["message_id", "transaction_id", "payment_type", "customer_id", "amount", "currency",
                      "sender_account", "receiver_account", "timestamp", "status", "error_message", "metadata"]


def normalize(df: DataFrame, as_of) -> DataFrame:
    """Canonical payment rows from raw rail messages (rejects are left out)."""
    return normalised_checked(df, as_of).where(F.col("_reason").isNull()).select(*NORMALISED_COLUMNS)


def normalize_rejects(df: DataFrame, as_of) -> DataFrame:
    """Rail messages that do not normalise, in the error-table shape."""
    bad = normalised_checked(df, as_of).where(F.col("_reason").isNotNull())
    return _error_rows(bad, F.col("_reason"), as_of)


def memos(df: DataFrame) -> DataFrame:
    """The top-level string memo of each parseable message."""
    p = parsed(df, ["memo"]).where(F.col(ERROR).isNull())
    return p.select(F_.string("memo").alias("memo")).where(F.col("memo").isNotNull())
