"""Synthetic payment generators, distributed over ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import draws as D
from ledgerflow.functions import times

# Nested (bulk) payments: payment type mix and the other value sets.
BULK_TYPES = {"ACH": 0.30, "WIRE": 0.15, "CARD": 0.25, "RTP": 0.10, "SEPA": 0.10, "CHECK": 0.05, "P2P": 0.05}
BULK_STATUSES = ["COMPLETED", "PROCESSING", "PENDING"]
BULK_CURRENCIES = ["USD", "EUR", "GBP"]
PARTY_TYPES = ["INDIVIDUAL", "CORPORATE"]
ROUTING_TYPES = ["ABA", "SWIFT", "IBAN"]
ACH_SEC_CODES = ["CCD", "PPD", "WEB"]
WIRE_CHARGES = ["OUR", "BEN", "SHA"]

# Canonical stream messages: type and currency mixes.
MESSAGE_TYPES = {"CREDIT": 0.4, "DEBIT": 0.3, "WIRE": 0.2, "ACH": 0.1}
MESSAGE_CURRENCIES = {"USD": 0.5, "EUR": 0.25, "GBP": 0.15, "JPY": 0.1}

# Raw rail messages: value sets per rail.
RAIL_SEC_CODES = ["PPD", "CCD", "WEB", "TEL"]
RAIL_CURRENCIES = ["USD", "EUR", "GBP", "JPY"]
WIRE_PURPOSES = ["SUPP", "SALA", "TRAD", "COMM"]
WIRE_INSTRUCTIONS = ["CHQB", "CORT", "PHOB", "REPA"]
RTP_SPEEDS = ["INSTANT", "SAME_DAY", "NEXT_DAY"]
RTP_PURPOSES = ["PERSONAL", "BUSINESS", "INVOICE", "TRANSFER"]
CUSTOMER_TYPES = ["INDIVIDUAL", "BUSINESS"]
MEMO_WORDS = ["invoice", "payroll", "rent", "subscription", "refund", "services", "quarterly", "supplies"]


ROWS_PER_PARTITION = 1_000_000


def row_numbers(spark: SparkSession, n: int) -> DataFrame:
    """Row numbers 0..n-1 split into partitions of at most about a million rows."""
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    return spark.range(0, n, 1, parts)


def nested_payments(spark: SparkSession, n: int, customers: int, start, end, seed: int) -> DataFrame:
    """``n`` nested payments for ``customers`` customers with creation days from start to end."""
    first = times.day(start)
    days = (times.day(end) - first).days + 1
    row = F.col("id")
    ptype = D.weighted(seed, row, "payment_type", BULK_TYPES)
    base = F.lit(int(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc).timestamp()))
    created = F.timestamp_seconds(base + D.integer(seed, row, "day", 0, days - 1) * 86400
                                  + D.integer(seed, row, "second", 0, 86399))
    header = F.struct(D.uuid(seed, row, "payment_id").alias("payment_id"), ptype.alias("payment_type"),
                      F.lit("1.0").alias("version"), created.alias("created_at"), created.alias("updated_at"),
                      D.choice(seed, row, "status", BULK_STATUSES).alias("status"))
    amount = F.struct(D.money(seed, row, "amount", 10, 10000).alias("value"),
                      D.choice(seed, row, "currency", BULK_CURRENCIES).alias("currency"))
    party = F.struct(F.struct(
        F.concat(F.lit("CUST"), F.lpad(D.integer(seed, row, "customer", 1, customers).cast("string"), 6, "0"))
        .alias("party_id"),
        D.choice(seed, row, "party_type", PARTY_TYPES).alias("party_type"),
        F.struct(F.concat(F.lit("ACC"), D.digits(seed, row, "account", 6)).alias("account_id"),
                 F.struct(D.choice(seed, row, "routing_type", ROUTING_TYPES).alias("type"),
                          F.concat(F.lit("ROUTE"), D.digits(seed, row, "routing", 6)).alias("value"))
                 .alias("routing_info")).alias("account_info")).alias("originator"))
    specific = F.struct(
        F.when(ptype == "ACH", D.choice(seed, row, "sec_code", ACH_SEC_CODES)).alias("sec_code"),
        F.when(ptype == "ACH", F.array(F.concat(F.lit("INVOICE"), D.digits(seed, row, "addenda", 4))))
        .alias("addenda"),
        F.when(ptype == "WIRE", F.lit("MT103")).alias("message_type"),
        F.when(ptype == "WIRE", D.choice(seed, row, "charges", WIRE_CHARGES)).alias("charges_instruction"))
    specific = F.when(ptype.isin("ACH", "WIRE"), specific)
    return row_numbers(spark, n).select(header.alias("payment_header"), amount.alias("amount"),
                                 party.alias("parties"), specific.alias("type_specific_data"))


def payment_messages(spark: SparkSession, n: int, seed: int, as_of) -> DataFrame:
    """``n`` canonical payment messages as UTF-8 JSON, stamped ``as_of``."""
    row = F.col("id")
    when = times.utc(as_of)
    counter = row + 1
    meta = F.to_json(F.struct(D.uuid(seed, row, "generation_id").alias("generation_id"),
                              counter.alias("counter"),
                              F.lit(when.timestamp()).alias("publish_time")))
    account = lambda f: F.concat(F.lit("ACC"), F.lpad(D.integer(seed, row, f, 1, 1000).cast("string"), 4, "0"))
    payload = F.struct(
        F.concat(F.lit("STREAM_"), D.uuid(seed, row, "transaction_id")).alias("transaction_id"),
        D.weighted(seed, row, "payment_type", MESSAGE_TYPES).alias("payment_type"),
        F.concat(F.lit("CUST"), F.lpad(D.integer(seed, row, "customer", 1, 1000).cast("string"), 4, "0"))
        .alias("customer_id"),
        D.money(seed, row, "amount", 10, 1000).alias("amount"),
        D.weighted(seed, row, "currency", MESSAGE_CURRENCIES).alias("currency"),
        account("sender").alias("sender_account"), account("receiver").alias("receiver_account"),
        F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).alias("timestamp"),
        F.lit("COMPLETED").alias("status"), F.lit("").alias("error_message"), meta.alias("metadata"))
    return row_numbers(spark, n).select(
        F.format_string("%016d", counter).alias("message_id"),
        F.encode(F.to_json(payload), "UTF-8").alias("data"),
        F.lit(when).alias("publish_time"))


def rail_messages(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` raw ACH, WIRE and RTP messages, about a third each, as UTF-8 JSON."""
    row = F.col("id")
    rail = D.choice(seed, row, "rail", ["ACH", "WIRE", "RTP"])
    customer = F.concat(F.lit("CUST"), D.integer(seed, row, "customer", 1000, 9999).cast("string"))
    ctype = D.choice(seed, row, "customer_type", CUSTOMER_TYPES)
    bank = lambda f: F.concat(F.lit("BANK"), D.digits(seed, row, f, 3))
    acct = lambda f: F.concat(F.lit("ACCT"), D.digits(seed, row, f, 7))
    memo = F.concat_ws(" ", D.choice(seed, row, "memo_a", MEMO_WORDS), D.choice(seed, row, "memo_b", MEMO_WORDS))
    ach = F.to_json(F.struct(
        F.concat(F.lit("ACH"), D.uuid(seed, row, "id")).alias("ach_transaction_id"), F.lit("ACH").alias("payment_type"),
        customer.alias("customer_id"), D.money(seed, row, "amount", 100, 10000).alias("amount"),
        D.digits(seed, row, "s_routing", 9).alias("sender_routing_number"),
        D.digits(seed, row, "s_account", 7).alias("sender_account_number"),
        D.digits(seed, row, "r_routing", 9).alias("receiver_routing_number"),
        D.digits(seed, row, "r_account", 7).alias("receiver_account_number"),
        D.choice(seed, row, "sec_code", RAIL_SEC_CODES).alias("sec_code"), memo.alias("memo"),
        F.lit("PAYMENT").alias("company_entry_description"), ctype.alias("customer_type")))
    wire = F.to_json(F.struct(
        F.concat(F.lit("WIRE"), D.uuid(seed, row, "id")).alias("wire_id"), F.lit("WIRE").alias("payment_type"),
        customer.alias("customer_id"), D.money(seed, row, "amount", 1000, 100000).alias("amount"),
        D.choice(seed, row, "currency", RAIL_CURRENCIES).alias("currency"),
        bank("s_bank").alias("sender_bank_code"), acct("s_acct").alias("sender_account"),
        bank("r_bank").alias("receiver_bank_code"), acct("r_acct").alias("receiver_account"),
        F.concat(F.lit("CORR"), D.digits(seed, row, "corr", 3)).alias("correspondent_bank"),
        D.choice(seed, row, "purpose", WIRE_PURPOSES).alias("purpose_code"),
        D.choice(seed, row, "instruction", WIRE_INSTRUCTIONS).alias("instruction_code"),
        ctype.alias("customer_type")))
    rtp = F.to_json(F.struct(
        F.concat(F.lit("RTP"), D.uuid(seed, row, "id")).alias("rtp_id"), F.lit("RTP").alias("payment_type"),
        customer.alias("customer_id"), D.money(seed, row, "amount", 10, 5000).alias("amount"),
        bank("s_bank").alias("sender_bank_id"), acct("s_acct").alias("sender_account"),
        bank("r_bank").alias("receiver_bank_id"), acct("r_acct").alias("receiver_account"),
        D.choice(seed, row, "speed", RTP_SPEEDS).alias("settlement_speed"),
        D.choice(seed, row, "purpose", RTP_PURPOSES).alias("purpose"),
        F.concat(F.lit("RMT"), D.digits(seed, row, "remit", 4)).alias("remittance_info"),
        ctype.alias("customer_type")))
    data = F.when(rail == "ACH", ach).when(rail == "WIRE", wire).otherwise(rtp)
    return row_numbers(spark, n).select(F.format_string("%016d", row + 1).alias("message_id"),
                                 F.encode(data, "UTF-8").alias("data"))
