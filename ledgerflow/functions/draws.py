"""Reproducible random draws as Column expressions.

Every draw is a hash of (seed, row number, field name), so a row's values
depend only on the seed and its number: any partitioning, any executor and
any retry produce the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform(seed: int, row: Column, field: str) -> Column:
    """A uniform double in [0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), row, F.lit(field))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def integer(seed: int, row: Column, field: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, row, field) * (high - low + 1))).cast("long")


def choice(seed: int, row: Column, field: str, values: Sequence[str]) -> Column:
    """One of ``values`` with equal probability."""
    i = integer(seed, row, field, 0, len(values) - 1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), (i + 1).cast("int"))


def weighted(seed: int, row: Column, field: str, weights: dict[str, float]) -> Column:
    """The first label whose cumulative (normalised) weight exceeds the draw; the first label as fallback."""
    u = uniform(seed, row, field)
    total = sum(weights.values())
    labels = list(weights)
    expr = F.lit(labels[0])
    cum = 0.0
    conds = []
    for label in labels:
        cum += weights[label] / total
        conds.append((u < F.lit(cum), label))
    for cond, label in reversed(conds):
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def money(seed: int, row: Column, field: str, low: float, high: float) -> Column:
    """A uniform amount in [low, high] rounded to cents."""
    return F.round(F.lit(float(low)) + uniform(seed, row, field) * F.lit(float(high - low)), 2)


def digits(seed: int, row: Column, field: str, width: int, low: int = 0) -> Column:
    """A zero-padded decimal number of ``width`` digits, at least ``low``."""
    return F.lpad(integer(seed, row, field, low, 10 ** width - 1).cast("string"), width, "0")


def uuid(seed: int, row: Column, field: str) -> Column:
    """A version-4 shaped UUID, distinct per row (the row number fills the last group)."""
    a = F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), row, F.lit(field + ":a"))), 16, "0")
    b = F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), row, F.lit(field + ":b"))), 16, "0")
    tail = F.lpad(F.lower(F.hex(row)), 12, "0")
    return F.lower(F.concat(F.substring(a, 1, 8), F.lit("-"), F.substring(a, 9, 4), F.lit("-4"),
                            F.substring(a, 13, 3), F.lit("-"), F.lit("8"), F.substring(b, 1, 3), F.lit("-"), tail))
