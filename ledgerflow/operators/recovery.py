"""Rejected payloads checked again, and a Bloom filter over the warehouse's ids.

Most recovered payments are not in the warehouse.  The filter proves that for
nearly all of them, so only the few it is unsure of are looked up by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import times
from ledgerflow.operators import messages as M
from ledgerflow.operators import rails as RL
from ledgerflow.schemas import PAYMENT_COLUMNS

#: 64-bit words of the filter.  It never grows beyond them, so it can be sent to every task.
FILTER_WORDS = 1 << 20
#: Bits that an id sets, all in one word.
ID_BITS = 4
#: What bytes became that were not valid UTF-8.
LOST = "�"


def _place(ident: Column) -> tuple[Column, Column]:
    """The word of an id and the bits it sets there."""
    bits = F.lit(0).cast("long")
    for k in range(ID_BITS):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(ident, F.lit(k)), F.lit(64)).cast("int")))
    return F.pmod(F.xxhash64(ident), F.lit(FILTER_WORDS)), bits


def id_filter(ids: DataFrame) -> DataFrame:
    """(word, bits): a Bloom filter of the first column of ``ids``, of at most ``FILTER_WORDS`` rows."""
    word, bits = _place(F.col(ids.columns[0]))
    return ids.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))


def without_known(rows: DataFrame, known: DataFrame, column: str = "transaction_id") -> DataFrame:
    """The rows whose id equals none in ``known``; most are let through by the filter alone."""
    word, bits = _place(F.col(column))
    asked = rows.withColumn("_word", word).withColumn("_bits", bits)
    held = F.broadcast(id_filter(known.select(column))).select(F.col("word").alias("_word"), F.col("bits").alias("_held"))
    judged = asked.join(held, "_word", "left").withColumn(
        "_maybe", F.coalesce(F.col("_held").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))).drop("_word", "_bits", "_held")
    unsure = judged.where("_maybe")
    found = known.select(column).join(unsure.select(column).distinct(), column, "left_semi").distinct()
    return judged.where("not _maybe").unionByName(unsure.join(found, column, "left_anti")).drop("_maybe").select(*rows.columns)


def checked_again(errors: DataFrame, as_of, rail_job: str = "ingest_rail_messages") -> DataFrame:
    """Each distinct rejected payload as a payment, with the reason (``_reason``) if it fails again and its text (``_raw``).

    Payloads of ``rail_job`` are normalised, all others validated as warehouse
    rows.  A payload whose original bytes are lost always fails.
    """
    payloads = errors.select("raw_data", F.coalesce(F.col("job") == rail_job, F.lit(False)).alias("rail")).distinct()
    # The payload itself stands for the message's id, so that it is at hand afterwards.
    messages = payloads.select(F.col("raw_data").alias("message_id"), F.encode("raw_data", "UTF-8").alias("data"),
                               times.ts_lit(as_of).alias("publish_time"), "rail")
    columns = ["message_id", *PAYMENT_COLUMNS, "_reason"]
    both = (M.validated_checked(messages.where("not rail")).select(*columns)
            .unionByName(RL.normalised_checked(messages.where("rail"), as_of).select(*columns)))
    lost = F.coalesce(F.contains("message_id", F.lit(LOST)), F.lit(True))
    return (both.withColumn("_reason", F.when(lost, F.lit("invalid_utf8")).otherwise(F.col("_reason")))
            .withColumnRenamed("message_id", "_raw"))
