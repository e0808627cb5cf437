"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontamination, mixing, quality_rules, shingle_join, token_store
from ledgerflow.session import prepare, stored, work_path

#: Any text with a word may stay if it is written well: no least length here, and only longer texts are judged by repetition.
RULES = (quality_rules.Rule("n_words", least=1), quality_rules.Rule("repeat_share", most=0.5, from_words=50),
         *quality_rules.STYLE_RULES)


def good_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_rules.keep_quality(docs, RULES)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    prepare(spark)
    return shingle_join.without_near_copies(docs, size=5, percent=80)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources' words by weight; a row is a document's part in one block of the mix."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids and list what was stored."""
    path = work_path(prepare(spark), "corpus-tokens")
    token_store.write_tokens(docs, path)
    return token_store.read_documents(spark, path)


STAGES = [
    ("quality rules", good_writing),
    ("near copies", no_near_copies),
    ("benchmark text", no_benchmark_text),
    ("source mix", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
