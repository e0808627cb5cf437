"""Filters and reshaping over the long cell table.

A wide-column table is stored as one record per cell version:
``(write_id, table_name, row_key, family, qualifier, value, ts)``.  A stored
row is one ``(table_name, row_key)``.  Filters select *cells*; a row left
without cells simply disappears.  Regular expressions match the whole
string, and ranges compare UTF-8 bytes (Spark's binary string order).

Version resolution is always newest-wins: greatest ``ts``, then greatest
``write_id``.  It is computed with aggregates over ``struct(ts, write_id,
...)`` so partial aggregation runs before any shuffle, and a column with
many versions never needs its versions in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import times
from ledgerflow.schemas import CELL_COLUMNS

ROW = ["table_name", "row_key"]
COLUMN = ["table_name", "row_key", "family", "qualifier"]
CellFilter = Callable[[DataFrame], DataFrame]


def full_match(col: Column, pattern: str) -> Column:
    r"""Whole-string regular expression match (anchored with \A and \z)."""
    return col.rlike(f"\\A(?:{pattern})\\z")


def in_range(col: Column, start: str | None, end: str | None,
             start_closed: bool = True, end_closed: bool = False) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((col >= F.lit(start)) if start_closed else (col > F.lit(start)))
    if end is not None:
        cond = cond & ((col <= F.lit(end)) if end_closed else (col < F.lit(end)))
    return cond


# -- single-cell filters ---------------------------------------------------

def pass_all(cells: DataFrame) -> DataFrame:
    return cells


def block_all(cells: DataFrame) -> DataFrame:
    return cells.where(F.lit(False))


def key_lookup(cells: DataFrame, keys: Sequence[str] | DataFrame) -> DataFrame:
    """Cells whose row_key is one of ``keys`` (a repeated key does not repeat cells)."""
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("row_key")).distinct()
        return cells.join(wanted, "row_key", "left_semi").select(*cells.columns)
    return cells.where(F.col("row_key").isin(list(dict.fromkeys(keys))))


def key_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.where(F.col("row_key").startswith(prefix))


def key_range(cells: DataFrame, start: str | None, end: str | None,
              start_closed: bool = True, end_closed: bool = False) -> DataFrame:
    return cells.where(in_range(F.col("row_key"), start, end, start_closed, end_closed))


def key_regex(cells: DataFrame, pattern: str) -> DataFrame:
    return cells.where(full_match(F.col("row_key"), pattern))


def family_regex(cells: DataFrame, pattern: str) -> DataFrame:
    return cells.where(full_match(F.col("family"), pattern))


def qualifier_regex(cells: DataFrame, pattern: str) -> DataFrame:
    return cells.where(full_match(F.col("qualifier"), pattern))


def value_regex(cells: DataFrame, pattern: str) -> DataFrame:
    return cells.where(full_match(F.col("value"), pattern))


def qualifier_range(cells: DataFrame, start: str | None, end: str | None,
                    start_closed: bool = True, end_closed: bool = False) -> DataFrame:
    return cells.where(in_range(F.col("qualifier"), start, end, start_closed, end_closed))


def value_range(cells: DataFrame, start: str | None = None, end: str | None = None,
                start_closed: bool = True, end_closed: bool = False) -> DataFrame:
    """Values in a byte-wise text range; either bound may be absent."""
    return cells.where(in_range(F.col("value"), start, end, start_closed, end_closed))


def select_columns(cells: DataFrame, specs: Sequence[str]) -> DataFrame:
    """Whole families (``family``) or single columns (``family:qualifier``).

    A spec splits at its first colon only, since qualifiers hold colons.
    """
    families, columns = [], []
    for spec in specs:
        if ":" in spec:
            fam, qual = spec.split(":", 1)
            columns.append((fam, qual))
        else:
            families.append(spec)
    cond = F.col("family").isin(families) if families else F.lit(False)
    for fam, qual in dict.fromkeys(columns):
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cells.where(cond)


def timestamp_range(cells: DataFrame, ranges: Sequence[tuple]) -> DataFrame:
    """Cells written in any of several ``[start, end)`` ranges of ``ts``."""
    cond = F.lit(False)
    for start, end in ranges:
        cond = cond | times.in_range(F.col("ts"), start, end)
    return cells.where(cond)


def strip_values(cells: DataFrame) -> DataFrame:
    return cells.withColumn("value", F.lit(""))


def apply_label(cells: DataFrame, label: str) -> DataFrame:
    return cells.withColumn("label", F.lit(label))


def sample_rows(cells: DataFrame, p: float, seed: int) -> DataFrame:
    """Keep each whole stored row with probability ``p``, reproducibly.

    The draw is a hash of (seed, table_name, row_key), so it ignores
    partitioning and never splits a row.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col("table_name"), F.col("row_key"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return cells.where(u < F.lit(float(p)))


# -- composition -----------------------------------------------------------

def chain(cells: DataFrame, *filters: CellFilter) -> DataFrame:
    """Each filter applied to the previous one's output."""
    for f in filters:
        cells = f(cells)
    return cells


def interleave(cells: DataFrame, *filters: CellFilter) -> DataFrame:
    """Bag union of the branches: a cell passing two branches appears twice."""
    out = None
    for f in filters:
        part = f(cells)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out if out is not None else block_all(cells)


def condition(cells: DataFrame, test: CellFilter, then: CellFilter, otherwise: CellFilter) -> DataFrame:
    """Per stored row: ``then`` on rows where ``test`` finds a cell, else ``otherwise``.

    The tested keys are distinct stored rows; both branches are semi/anti
    joins on them, so no cell is duplicated.
    """
    hit = test(cells).select(*ROW).distinct()
    yes = then(cells.join(hit, ROW, "left_semi").select(*cells.columns))
    no = otherwise(cells.join(hit, ROW, "left_anti").select(*cells.columns))
    return yes.unionByName(no)


# -- versions and per-row positions ------------------------------------------

def _cell_order() -> list[Column]:
    return [F.col("family"), F.col("qualifier"), F.col("ts").desc(), F.col("write_id").desc()]


def cells_per_row_limit(cells: DataFrame, n: int) -> DataFrame:
    """The first ``n`` cells of each row, in column order, newest version first.

    ``row_number() <= n`` lets Spark cut each row to ``n`` cells on the map
    side (a group limit) before the shuffle.
    """
    if n <= 0:
        return block_all(cells)
    w = Window.partitionBy(*ROW).orderBy(*_cell_order())
    return cells.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def cells_per_row_offset(cells: DataFrame, n: int) -> DataFrame:
    """Each row without its first ``n`` cells.

    The first ``n`` cells come from the group-limited window; the rest is an
    anti join on the unique ``write_id``, which spreads evenly whatever the
    size of a row.
    """
    if n <= 0:
        return cells
    head = cells_per_row_limit(cells, n).select("write_id")
    return cells.join(head, "write_id", "left_anti").select(*cells.columns)


def latest_versions(cells: DataFrame, n: int = 1, skip: int = 0) -> DataFrame:
    """Versions ranked ``skip+1`` to ``skip+n`` (newest first) of each column."""
    if n <= 0:
        return block_all(cells)
    w = Window.partitionBy(*COLUMN).orderBy(F.col("ts").desc(), F.col("write_id").desc())
    ranked = cells.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= skip + n)
    return ranked.where(F.col("_rn") > skip).drop("_rn")


def newest_cells(cells: DataFrame) -> DataFrame:
    """One cell per column: the newest version, all cell columns kept."""
    newest = F.max(F.struct("ts", "write_id", "value"))
    return (cells.groupBy(*COLUMN).agg(newest.alias("n"))
            .select(F.col("n.write_id").alias("write_id"), *COLUMN,
                    F.col("n.value").alias("value"), F.col("n.ts").alias("ts"))
            .select(*CELL_COLUMNS))


def current_values(cells: DataFrame) -> DataFrame:
    """Each column's newest value, with its time, write id and version count."""
    newest = F.max(F.struct("ts", "write_id", "value"))
    return (cells.groupBy(*COLUMN).agg(newest.alias("n"), F.count("*").alias("versions"))
            .select(*COLUMN, F.col("n.value").alias("value"), F.col("n.ts").alias("ts"),
                    F.col("n.write_id").alias("write_id"), "versions"))


def cells_per_row(cells: DataFrame) -> DataFrame:
    """Cell count (all versions) and sorted distinct column names per stored row."""
    name = F.concat(F.col("family"), F.lit(":"), F.col("qualifier"))
    return cells.groupBy(*ROW).agg(F.count("*").alias("cell_count"),
                                   F.sort_array(F.collect_set(name)).alias("columns"))


def head_rows(cells: DataFrame, table: str, n: int) -> DataFrame:
    """Every cell of the first ``n`` stored rows of ``table`` in key order (a distributed top-n, joined back)."""
    rows = cells.where(F.col("table_name") == table)
    first = rows.select("row_key").distinct().orderBy("row_key").limit(n)
    return rows.join(first, "row_key", "left_semi").select(*cells.columns)


def expire_cells(cells: DataFrame, retention_days: dict[str, int], as_of,
                 table_prefix: str = "payments_by_") -> DataFrame:
    """Drop cells older than their family's retention; other families are kept."""
    as_of = times.utc(as_of)
    import datetime as dt
    expired = F.lit(False)
    for family, days in retention_days.items():
        bound = as_of - dt.timedelta(days=days)
        expired = expired | ((F.col("family") == family) & (F.col("ts") < F.lit(bound)))
    applies = F.col("table_name").startswith(table_prefix)
    return cells.where(~(applies & expired))


def count_stored_rows(cells: DataFrame) -> DataFrame:
    return cells.select(*ROW).distinct().agg(F.count("*").alias("stored_rows"))
