"""Ready-to-run jobs over a folder of tables: ``(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import (decontamination, licenses, manifest, mixing, quality_model, quality_rules, secret_scan, shingle_join,
                            spelling, token_store, toxicity, urls, warc)
from ledgerflow.session import prepare, work_path

#: Host and folder rules for crawled pages.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(_read(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence names, notices and labels in every document."""
    return licenses.scan_licenses(_read(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the host and folder rules allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return urls.judge_urls(_read(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from labels."""
    return toxicity.toxic_documents(_read(spark, root, "documents"), _read(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archive holds."""
    path = work_path(spark, "web-archive")
    warc.write_archive(_read(spark, root, "pages"), path)
    return warc.read_pages(spark, path).drop("payload")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a token store and list what the store holds."""
    path = work_path(spark, "token-store")
    token_store.write_tokens(_read(spark, root, "documents"), path)
    return token_store.read_documents(spark, path)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, exact or with some words replaced."""
    return decontamination.leaked_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document's writing and whether the quality rules keep it."""
    return quality_rules.document_quality(_read(spark, root, "documents"))


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 90 % equal three-word shingles."""
    return shingle_join.similar_groups(_read(spark, root, "documents"), size=3, percent=90)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with a passage model learned from labels."""
    return quality_model.good_documents(_read(spark, root, "documents"), _read(spark, root, "labels"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where passwords, access keys and hexadecimal keys stand in every document, also encoded ones."""
    return secret_scan.secret_spans(_read(spark, root, "documents"))


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words with the spelling that each is a variant of."""
    return spelling.spelling_groups(_read(spark, root, "documents"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A hash tree over all documents by source, with the proof of each."""
    return manifest.dataset_manifest(_read(spark, root, "documents"))
