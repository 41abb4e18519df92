"""Find passages of benchmark items in documents by a prefix-filtered join of word shingles."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .texts import LOWER, UPPER, slices, written

#: ASCII bytes other than letters and digits part words; A-Z count as a-z.
TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))

#: Words per shingle. A code takes 21 bits, so three fit a 64-bit key.
SHINGLE, CODE_BITS = 3, 21
MATCHES = "array<struct<first: int, last: int, items: array<string>>>"


class Windows(NamedTuple):
    """Benchmark windows of one length, sorted by the key of their rarest shingle."""

    keys: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    items: list[list[str]]


def split_words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def _shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` codes along the last axis."""
    keys = np.zeros(codes.shape[:-1] + (codes.shape[-1] - size + 1,), np.int64)
    for i in range(size):
        keys = (keys << CODE_BITS) | codes[..., i:i + keys.shape[-1]]
    return keys


def index_items(items: list[tuple[str, bytes]], window: int) -> tuple[dict[bytes, int], list[Windows]]:
    """Word codes and windows of ``(item id, text)`` pairs.

    A window matches only where its rarest shingle does, so that single shingle is the
    necessary prefix to join on. Rarity is counted over all windows of the same length.
    """
    vocabulary: dict[bytes, int] = {}
    holders: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        codes = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)]
        length = min(window, len(codes))
        for start in range(len(codes) - length + 1 if length else 0):
            holders[length][tuple(codes[start:start + length])].add(item)
    if len(vocabulary) >= 1 << CODE_BITS:
        raise ValueError("too many distinct words in one benchmark block; lower block_bytes")
    tables = []
    for length, found in holders.items():
        codes = np.array(list(found), np.int64)
        shingles = _shingles(codes, min(SHINGLE, length))
        _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        offsets = counts[inverse.reshape(shingles.shape)].argmin(axis=1)
        keys = shingles[np.arange(len(codes)), offsets]
        order = np.argsort(keys, kind="stable")
        names = [sorted(x) for x in found.values()]
        tables.append(Windows(keys[order], offsets[order], codes[order], [names[i] for i in order]))
    return vocabulary, tables


def find_windows(texts: list[bytes], vocabulary: dict[bytes, int], tables: list[Windows]) -> list[list[dict]]:
    """For each text its matched word ranges, merged where they touch the same items' windows."""
    words = [split_words(t) for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    codes = np.zeros(ends[-1], np.int64)
    for w, end in zip(words, ends):
        codes[end - 1 - len(w):end - 1] = np.fromiter((vocabulary.get(x, 0) for x in w), np.int64, len(w))
    hits: list[tuple[int, int, int, int]] = []
    for t, table in enumerate(tables):
        length = table.codes.shape[1]
        size = min(SHINGLE, length)
        if len(codes) < length:
            continue
        known = np.ones(len(codes) - size + 1, bool)
        for i in range(size):
            known &= codes[i:i + len(known)] > 0
        places = np.flatnonzero(known)
        keys = _shingles(codes, size)[places]
        low, high = (np.searchsorted(table.keys, keys, side) for side in ("left", "right"))
        found = high > low
        low, many, places = low[found], (high - low)[found], places[found]
        which = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        starts = np.repeat(places, many) - table.offsets[which]
        doc = np.searchsorted(ends, np.repeat(places, many), "right")
        first = np.where(doc > 0, ends[doc - 1], 0)
        fits = (starts >= first) & (starts + length < ends[doc])
        starts, which, doc, first = starts[fits], which[fits], doc[fits], first[fits]
        same = np.ones(len(starts), bool)
        for i in range(length):
            same &= codes[starts + i] == table.codes[which, i]
        hits += zip(doc[same].tolist(), (starts - first)[same].tolist(), [t] * int(same.sum()), which[same].tolist())
    matches: list[list[dict]] = [[] for _ in texts]
    for doc, start, t, which in sorted(hits):
        last, items = start + tables[t].codes.shape[1] - 1, tables[t].items[which]
        ranges = matches[doc]
        if ranges and start <= ranges[-1]["last"] + 1:
            ranges[-1]["last"] = max(last, ranges[-1]["last"])
            ranges[-1]["items"].update(items)
        else:
            ranges.append({"first": start, "last": last, "items": set(items)})
    return [[r | {"items": sorted(r["items"])} for r in ranges] for ranges in matches]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                   block_bytes: int = 4 << 20) -> DataFrame:
    """Add to each document what it shares with the items of ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole of a shorter one.
    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``hit_ranges``
    (first and last word number and items of each passage), ``hit_items`` (ids as sorted
    text) and ``contaminated`` (``n_hit`` is at least ``percent`` of the words).

    The benchmark is read in blocks of about ``block_bytes`` of text. Each block is indexed,
    sent to the executors and matched against all documents, so any number of items costs
    bounded memory and one more pass per block. Null or empty texts have no words; items
    without words match nothing; a null item id is written as empty text. Columns with the
    names of the added ones are replaced.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found, columns = docs, []
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(index_items([(r["item"], bytes(r["text"])) for r in rows], window))

        @F.arrow_udf(MATCHES)
        def matches(text: pa.Array) -> pa.Array:
            vocabulary, tables = shared.value
            rows = [m for part in slices(text) for m in find_windows(part, vocabulary, tables)]
            item = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("items", pa.list_(pa.string()))])
            return pa.array(rows, pa.list_(item))

        columns.append(f"_block{block}")
        found = found.withColumn(columns[-1], matches("text"))
        if blocks > 1:
            found = written(found, "benchmark_blocks")
    places = F.array_distinct(F.flatten(F.transform("hit_ranges", lambda r: F.sequence(r["first"], r["last"]))))
    return (found.withColumn("hit_ranges", F.concat(*columns)).drop(*columns)
            .withColumn("n_words", count_words("text"))
            .withColumn("n_hit", F.size(places).cast("long"))
            .withColumn("hit_items", F.array_sort(F.array_distinct(F.flatten(F.col("hit_ranges.items")))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    return pa.array([len(split_words(t)) for part in slices(text) for t in part], pa.int64())
