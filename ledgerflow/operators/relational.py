"""General row operators: projection, filtering, flat-map, routing, branching,
positions, per-worker resources and per-group user code."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.ordered import positions

UNICODE_SPACE = r"(?U)^\s+|\s+$"


def map_rows(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One-to-one projection."""
    return df.select(*[e.alias(n) for n, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows whose predicate is true (null counts as false)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def flat_map(df: DataFrame, array_expr: Column, name: str = "value") -> DataFrame:
    """Zero or more output rows per input row, one per array element."""
    return df.select("*", F.explode(array_expr).alias(name))


def with_index(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Label each row with its 0-based position in a total order (distributed)."""
    return positions(df, order, out=name)


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "unrouted",
          name: str = "route") -> DataFrame:
    """Tag each row with the first matching rule's output name (else ``default``)."""
    expr = F.lit(default)
    for label, cond in reversed(list(rules)):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(expr)
    return df.withColumn(name, expr)


def split_routes(routed: DataFrame, names: Sequence[str], name: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per output name from a routed DataFrame."""
    return {n: routed.where(F.col(name) == n).drop(name) for n in names}


def branch_tags(df: DataFrame, branches: Sequence[tuple[str, Column]], name: str = "branch") -> DataFrame:
    """One row per (branch, input row in it), from a single pass over the input.

    A chained branch is expressed as the conjunction of its steps' conditions.
    """
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in branches])
    return df.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias(name), "*")


def branch(df: DataFrame, steps: Mapping[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Named results of independent steps over one (persisted) input."""
    shared = df.persist()
    return {name: step(shared) for name, step in steps.items()}


def map_with_resource(df: DataFrame, setup: Callable[[], object], fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      schema: T.StructType, teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Apply ``fn(resource, batch)`` with one resource per task, set up and torn down around it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)


def apply_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Run user code on each whole group.

    The whole group is handed to ``fn`` in one task, so use it only where a
    group is bounded; built-in aggregates (see ``ordered.exact_percentiles``)
    scale to groups of any size.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def clean_records(df: DataFrame) -> DataFrame:
    """Trim names, parse ages, normalise emails; drop empty names and unusable ages."""
    name = F.regexp_replace(F.col("name"), UNICODE_SPACE, "")
    age_text = F.regexp_replace(F.col("age"), UNICODE_SPACE, "")
    age = F.when(age_text.rlike(r"^[+-]?[0-9]+$"), age_text.try_cast("long"))
    email = F.lower(F.regexp_replace(F.col("email"), UNICODE_SPACE, ""))
    cleaned = df.select("customer_id", name.alias("name"), age.alias("age"), email.alias("email"))
    return cleaned.where((F.length("name") > 0) & (F.col("age") > 0))
