"""Amount classification, exact money sums and account comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents_exact(amount: Column) -> Column:
    """The amount rounded half up to two places, as an exact decimal.

    The double is first read as its shortest decimal text, so 2.675 is
    2.68 (not 2.67 as the binary value would round).
    """
    text = amount.cast("string")
    # All digits of a double fit one of the two types, so it is rounded only once.
    return F.coalesce(*(F.round(text.try_cast(kind), 2).cast(MONEY) for kind in ("decimal(38,24)", "decimal(38,10)")))


def money_text(amount: Column) -> Column:
    """Two-decimal text of an amount, e.g. 1000 -> '1000.00'."""
    return cents_exact(amount).cast("string")


def plain_text(amount: Column) -> Column:
    """The shortest decimal text of a double, without an exponent and with at least one decimal place."""
    text = amount.cast("string")
    # Trailing zeros go, but for one behind the point.
    written = F.coalesce(*(text.try_cast(kind).cast("string") for kind in ("decimal(38,17)", "decimal(38,0)")))
    whole = F.when(F.contains(written, F.lit(".")), written).otherwise(F.concat(written, F.lit(".0")))
    return F.when(F.contains(text, F.lit("E")), F.regexp_replace(whole, r"(\.\d+?)0+$", "$1")).otherwise(text)


def amount_category(amount: Column) -> Column:
    """small below 100, medium below 1000, else large."""
    return (F.when(amount < 100, F.lit("small"))
            .when(amount < 1000, F.lit("medium"))
            .otherwise(F.lit("large")))


def amount_cents(amount: Column) -> Column:
    """``amount * 100`` in double precision, truncated toward zero (19.99 -> 1998)."""
    return (amount * F.lit(100.0)).cast("long")


def is_high_value(amount: Column, threshold: float = 1000) -> Column:
    return amount >= F.lit(float(threshold))


def first3(text: Column) -> Column:
    """First three characters (code points), or all of a shorter text."""
    return F.substring(text, 1, 3)


def accounts_match(sender: Column, receiver: Column) -> Column:
    return sender == receiver


def is_internal(sender: Column, receiver: Column) -> Column:
    return first3(sender) == first3(receiver)
