"""Declared schemas of every table and message shape the library handles."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
DOUBLE = T.DoubleType()
LONG = T.LongType()
TS = T.TimestampType()

# The canonical warehouse row: eleven columns, the first nine required.
PAYMENT_COLUMNS = [
    "transaction_id", "payment_type", "customer_id", "amount", "currency",
    "sender_account", "receiver_account", "timestamp", "status",
    "error_message", "metadata",
]
REQUIRED_PAYMENT_COLUMNS = PAYMENT_COLUMNS[:9]

PAYMENT = T.StructType([
    T.StructField("transaction_id", STRING, False),
    T.StructField("payment_type", STRING, False),
    T.StructField("customer_id", STRING, False),
    T.StructField("amount", DOUBLE, False),
    T.StructField("currency", STRING, False),
    T.StructField("sender_account", STRING, False),
    T.StructField("receiver_account", STRING, False),
    T.StructField("timestamp", TS, False),
    T.StructField("status", STRING, False),
    T.StructField("error_message", STRING, True),
    T.StructField("metadata", STRING, True),
])

# Warehouse table as stored: the payment row plus its day partition.
WAREHOUSE = T.StructType(PAYMENT.fields + [T.StructField("event_date", T.DateType(), True)])

# Rejected input, one row per reject.
PAYMENT_ERROR = T.StructType([
    T.StructField("error_type", STRING, False),
    T.StructField("error_message", STRING, False),
    T.StructField("raw_data", STRING, False),
    T.StructField("timestamp", TS, False),
])

# Envelope of a raw message stream.
MESSAGE = T.StructType([
    T.StructField("message_id", STRING, True),
    T.StructField("data", T.BinaryType(), True),
    T.StructField("attributes", T.MapType(STRING, STRING), True),
    T.StructField("publish_time", TS, True),
])

# One version of one wide-column cell.
CELL_COLUMNS = ["write_id", "table_name", "row_key", "family", "qualifier", "value", "ts"]
CELL = T.StructType([
    T.StructField("write_id", LONG, True),
    T.StructField("table_name", STRING, True),
    T.StructField("row_key", STRING, True),
    T.StructField("family", STRING, True),
    T.StructField("qualifier", STRING, True),
    T.StructField("value", STRING, True),
    T.StructField("ts", TS, True),
])

NESTED_PAYMENT = T.StructType([
    T.StructField("payment_header", T.StructType([
        T.StructField("payment_id", STRING), T.StructField("payment_type", STRING),
        T.StructField("version", STRING), T.StructField("created_at", TS),
        T.StructField("updated_at", TS), T.StructField("status", STRING)])),
    T.StructField("amount", T.StructType([
        T.StructField("value", DOUBLE), T.StructField("currency", STRING)])),
    T.StructField("parties", T.StructType([
        T.StructField("originator", T.StructType([
            T.StructField("party_id", STRING), T.StructField("party_type", STRING),
            T.StructField("account_info", T.StructType([
                T.StructField("account_id", STRING),
                T.StructField("routing_info", T.StructType([
                    T.StructField("type", STRING), T.StructField("value", STRING)])),
            ])),
        ])),
    ])),
    T.StructField("type_specific_data", T.StructType([
        T.StructField("sec_code", STRING), T.StructField("addenda", T.ArrayType(STRING)),
        T.StructField("message_type", STRING), T.StructField("charges_instruction", STRING)])),
])

CUSTOMER_PROFILE = T.StructType([
    T.StructField("customer_id", STRING), T.StructField("name", STRING),
    T.StructField("email", STRING), T.StructField("age", STRING),
    T.StructField("customer_type", STRING), T.StructField("tier", STRING),
    T.StructField("region", STRING), T.StructField("updated_at", TS),
])

QUERY_RUN = T.StructType([
    T.StructField("run_id", LONG), T.StructField("query_type", STRING),
    T.StructField("target_table", STRING), T.StructField("execution_time_ms", DOUBLE),
    T.StructField("row_count", LONG), T.StructField("status", STRING),
    T.StructField("error", STRING), T.StructField("started_at", TS),
])

LOOKUP_REQUEST = T.StructType([
    T.StructField("request_id", LONG), T.StructField("customer_id", STRING),
    T.StructField("transaction_types", T.ArrayType(STRING)),
    T.StructField("start_date", STRING), T.StructField("end_date", STRING),
    T.StructField("query_type", STRING),
])

TABLE_SCHEMAS = {
    "payments": PAYMENT,
    "payment_messages": MESSAGE,
    "rail_messages": MESSAGE,
    "bulk_payments": NESTED_PAYMENT,
    "payment_cells": CELL,
    "customer_profiles": CUSTOMER_PROFILE,
    "lookup_requests": LOOKUP_REQUEST,
    "query_runs": QUERY_RUN,
}
