"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode it.

Each stage takes ``(spark, docs, root)`` and returns what it keeps; all but the last return
the columns of ``documents``. ``run`` writes every stage's result to the cluster's shared
folder before the next one reads it, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.llm import decontamination, line_runs, ngram_join, pieces, quality_rules
from lake_export.llm.texts import written
from lake_export.plans.common import table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that many of them share; ``n_chars`` follows the text."""
    kept = line_runs.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one(docs, n=5, percent=80)


def benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no notable share of benchmark passages."""
    found = decontamination.find_benchmark(docs, table(spark, root, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its text as ``piece_ids``."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("quality rules", quality), ("line dedup", repeated_lines), ("n-gram Jaccard join", near_duplicates),
          ("benchmark decontamination", benchmark), ("SentencePiece encoding", encoding)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root), "corpus")
    return docs
