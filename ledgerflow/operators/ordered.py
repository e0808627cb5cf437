"""Order-dependent work without global windows: rows cut into ordered ranges.

Spark samples the keys and gives each task one range of them, so even a group
that holds most rows is spread over many tasks.  Where a range ends, small
tables with one row per range (and group) carry the state to the next.
Everything runs in the JVM, and alike at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Columns that ``in_ranges`` adds: the number of a row's range, and its place there.
RANGE, PLACE = "_range", "_place"
#: Bits of ``monotonically_increasing_id`` that number the rows of a partition.
PLACE_BITS = (1 << 33) - 1


def in_ranges(df: DataFrame, keys: Sequence[Column | str], name: str = "ranges") -> DataFrame:
    """``df`` sorted by ``keys`` over all tasks, with ``_range`` and ``_place``.

    A row comes before another if its (_range, _place) is smaller.  The result
    is a stored table, because another run of the same sort may cut elsewhere.
    """
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(placed.withColumn(RANGE, F.spark_partition_id())
                  .withColumn(PLACE, F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_BITS))), name)


def sum_so_far(rows: DataFrame, groups: Sequence[str] = (), weight: Column | None = None, out: str = "running_total",
               size: str | None = None) -> DataFrame:
    """``running_sum`` for rows that ``in_ranges`` sorted by ``groups`` first; some may have been filtered out since."""
    weight = F.lit(1) if weight is None else weight
    so_far = Window.partitionBy(RANGE, *groups).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy(RANGE, *groups).agg(F.sum(weight).alias("_part"))
    return _carried(rows.withColumn("_within", F.sum(weight).over(so_far)), parts, F.col("_within"), groups, out, size).drop("_within")


def _carried(rows: DataFrame, parts: DataFrame, within: Column, groups: Sequence[str], out: str, size: str | None) -> DataFrame:
    """Add to ``within``, a sum inside one range, what the group's earlier ranges hold (``_part`` each)."""
    # A group has at most one row here for each range.
    whole = Window.partitionBy(*(groups or [F.lit(0)]))
    before = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    kept = [c for c in parts.columns if c not in (RANGE, "_part", *groups)]
    totals = parts.select(F.struct(RANGE, *groups).alias("_of"), F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_before"),
                          F.sum("_part").over(whole).alias("_all"), *kept)
    found = rows.join(totals, F.struct(RANGE, *groups).eqNullSafe(F.col("_of"))).withColumn(out, F.col("_before") + within)
    if size:
        found = found.withColumn(size, F.col("_all"))
    return found.drop("_before", "_all", "_of", *kept)


def running_sum(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (), weight: Column | None = None,
                out: str = "running_total", size: str | None = None) -> DataFrame:
    """Add the sum of ``weight`` (1 by default) over all earlier rows of the group and this one.

    Rows that tie in ``order`` follow each other in any one order.  ``size``
    names a column for the sum over the whole group.  Null is a group too.
    """
    groups, keys = list(groups), [*(F.col(g) for g in groups), *order]
    if weight is None:
        # Rows of a group lie side by side in their range, so their places count them.
        rows = in_ranges(df, keys)
        parts = rows.groupBy(RANGE, *groups).agg(F.count("*").alias("_part"), F.min(PLACE).alias("_first"))
        found = _carried(rows, parts, F.col(PLACE) - F.col("_first") + 1, groups, out, size)
    else:
        rows = in_ranges(df.withColumn("_weight", F.coalesce(weight, F.lit(0)).cast("long")), keys)
        found = sum_so_far(rows, groups, F.col("_weight"), out, size).drop("_weight")
    return found.drop(RANGE, PLACE)


def positions(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (), out: str = "position",
              size: str | None = None) -> DataFrame:
    """Add every row's place in its group, from 0, without gaps or repeats; ``size`` names a column for the group's rows."""
    return running_sum(df, order, groups, out=out, size=size).withColumn(out, F.col(out) - 1)


def beside(rows: DataFrame, columns: Sequence[str], out: str, ahead: bool = False) -> DataFrame:
    """Add a struct with ``columns`` of the row before (or the next one, if ``ahead``) to rows that ``in_ranges`` placed."""
    move, outermost = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    borders = rows.groupBy(RANGE).agg(outermost(F.struct(*columns), PLACE).alias("_border")).select(
        F.col(RANGE).alias("_of"), move("_border").over(Window.partitionBy(F.lit(0)).orderBy(RANGE)).alias("_border"))
    own = move(F.struct(*columns)).over(Window.partitionBy(RANGE).orderBy(PLACE))
    return (rows.withColumn(out, own).join(borders, F.col(RANGE) == F.col("_of"))
            .withColumn(out, F.coalesce(out, "_border")).drop("_border", "_of"))


def with_previous(df: DataFrame, order: Sequence[Column | str], columns: Sequence[str], out: str = "previous") -> DataFrame:
    """Add a struct with ``columns`` of the row before in ``order``, null for the first row."""
    return beside(in_ranges(df, order), columns, out).drop(RANGE, PLACE)


def greatest_before(df: DataFrame, order: Sequence[Column | str], value: str, out: str = "greatest") -> DataFrame:
    """Add the greatest ``value`` of all earlier rows in ``order``, null for the first row."""
    rows = in_ranges(df, order)
    earlier = Window.partitionBy(F.lit(0)).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    borders = rows.groupBy(RANGE).agg(F.max(value).alias("_most")).select(F.col(RANGE).alias("_of"), F.max("_most").over(earlier).alias("_most"))
    own = F.max(value).over(Window.partitionBy(RANGE).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn(out, own).join(borders, F.col(RANGE) == F.col("_of"))
            .withColumn(out, F.greatest(out, "_most")).drop("_most", "_of", RANGE, PLACE))


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles per group, one column for each of ``quantiles``; nulls are left out.

    With a group's n values in order, percentile q lies at place q (n - 1),
    between two values if that is no whole number.  Equal values are counted
    first; then every value knows the places it takes.
    """
    groups = list(groups)
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_count"))
    ranked = running_sum(counted, [value], groups, F.col("_count"), out="_upto", size="_rows")

    def at(place: Column) -> Column:
        return F.max(F.when((place < F.col("_upto")) & (place >= F.col("_upto") - F.col("_count")), F.col(value)))

    found = []
    for name, q in quantiles.items():
        place = F.lit(float(q)) * (F.col("_rows") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        found.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return ranked.groupBy(*groups).agg(*found)
