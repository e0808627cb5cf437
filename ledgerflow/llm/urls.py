"""URL filters: block and allow rules on hosts and folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.native import let, lower_ascii, numbers

#: The verdict on a url that no rule fits.
DEFAULT = "allow"
#: Hex digits of the digest that the join compares first.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a url; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _digested(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _expressions(host: Column, path: Column, labels: Column, folders: Column) -> Column:
    """Every host suffix of up to ``labels`` labels with every leading folder of up to ``folders`` slashes, and the path."""
    def of(names: Column, parts: Column) -> Column:
        suffixes = F.transform(numbers(1, F.least(F.size(names), labels)),
                               lambda k: F.array_join(F.slice(names, F.size(names) - k + 1, k), "."))
        leading = F.transform(numbers(1, F.least(F.size(parts) - 1, folders)),
                              lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
        return F.flatten(F.transform(suffixes, lambda s: F.transform(
            F.array_union(leading, F.array(path)), lambda p: F.concat(s, p))))

    return let(F.split(host, r"\."), lambda names: let(F.split(path, "/"), lambda parts: of(names, parts)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Every row of ``pages`` with the host, path, rule and verdict of its url.

    ``rules`` has ``host``, ``path`` and ``action``.  A rule fits its host and
    all subdomains.  Its path is a folder with the final slash, which fits all
    that lies in it, or a whole path.  The longest fitting rule decides, then
    the action and rule that sort last; without one, ``default`` does and the
    rule is null.  Urls are judged once each, however often they occur, and
    rows keep their other columns; columns named like the results are replaced.
    """
    listed = rules.select(F.concat("host", "path").alias("rule"), "action",
                          F.size(F.split("host", r"\.")).alias("labels"),
                          F.size(F.split("path", "/")).alias("slashes")).where("rule is not null").distinct()
    deepest = listed.agg(F.max("labels"), F.max("slashes")).first()
    known = listed.select("rule", "action", _digested(F.col("rule")).alias("known"))
    host, path = host_and_path(F.col("url"))
    asked = (pages.select("url").where("url is not null").distinct()
             .select("url", F.explode(_expressions(host, path, F.lit(deepest[0] or 0), F.lit(deepest[1] or 0))).alias("asked"))
             .select("url", _digested(F.col("asked")).alias("asked")))
    found = (asked.join(known, F.substring("asked", 1, SHORT) == F.substring("known", 1, SHORT))
             .where("asked = known").groupBy("url")
             .agg(F.max(F.struct(F.length("rule").alias("size"), "action", "rule")).alias("best"))
             .select(F.col("url").alias("its_url"), "best"))
    return (pages.join(found, F.col("url") == F.col("its_url"), "left").drop("its_url")
            .withColumns({"host": host, "path": path, "rule": F.col("best.rule"),
                          "verdict": F.coalesce("best.action", F.lit(default))}).drop("best"))
