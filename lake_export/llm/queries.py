"""The corpus jobs: each applies one operator to whole tables under ``root``.

Every function takes ``(spark, root)`` and returns a DataFrame. Ids and digests come back
instead of texts, so that results stay small; the operators themselves return the texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.common import table
from .centroids import cluster_vectors
from .decontamination import find_benchmark
from .line_runs import drop_repeated_lines
from .ngram_join import near_duplicates
from .ngram_lm import score_texts
from .pieces import decode, encode
from .quality_model import score_documents
from .quality_rules import judge
from .sharding import assign_shards
from .source_mix import mix_sources, word_count
from .vectors import whole_numbers
from .whitening import fit_whitening


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id as text (null: as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without lines that five documents or more share."""
    return drop_repeated_lines(table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the weighed quality rules keep."""
    return judge(table(spark, root, "documents")).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept", "quality")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    return find_benchmark(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with the shard's bytes of text and documents."""
    return assign_shards(table(spark, root, "documents")).select("doc_id", "shard", "shard_bytes", "shard_docs")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two folds of three."""
    docs = table(spark, root, "documents").withColumn("held_out", _fold(3) == 1)
    return score_documents(docs, table(spark, root, "labels").where(_fold(3) != 1), "held_out")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, with a digest of the text decoded from them.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(table(spark, root, "documents"), model_file), model_file).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a model of six folds of seven."""
    docs = table(spark, root, "documents").withColumn("held_out", _fold(7) == 2)
    return score_texts(docs, docs.where(~F.col("held_out")), "held_out")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its 16 leading components, each of variance one; a row per component."""
    vectors = table(spark, root, "embeddings")
    model = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(s)) for s in model.explained]).cast("array<double>")
    return (model.apply(vectors.select("vec_id", "embedding"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.get(shares, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding of 64 entries with its cluster after ten rounds from eight starts chosen by hash."""
    x = whole_numbers(F.col("embedding"), 1024)
    vectors = (table(spark, root, "embeddings").where(F.size("embedding") == 64)
               .select(F.col("vec_id").alias("id"), x.alias("x")).where(F.col("x").isNotNull()))
    lot = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    found = cluster_vectors(vectors, [r["x"] for r in vectors.orderBy(lot, "x").limit(8).collect()])
    digests = spark.createDataFrame(
        [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(found.centroids)],
        "cluster int, centroid_sha256 string")
    sums = found.rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = (sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
                .join(F.broadcast(digests), "cluster"))
    return found.rows.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
