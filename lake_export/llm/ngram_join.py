"""Link documents whose word n-gram sets have a high Jaccard similarity.

The join is the product of the document by n-gram incidence matrix with its transpose,
computed in blocks of documents. Which documents must meet in a block follows from their
sizes alone: two sets of similarity ``t`` differ in a bounded number of n-grams, so if the
hash range is cut into more parts than that, at least one part is equal in both. Where ``t``
is too low for parts of several n-grams, single n-grams from the front of a common order do.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..session import broadcast_if_small
from .components import components
from .texts import TO_LOWER, packed_rows, row_key, same_row, slices, written

SET = "struct<size: bigint, digest: binary, key: bigint, parts: array<bigint>>"
#: Documents and n-grams that one block of the matrix product holds.
BLOCK_DOCS, BLOCK_GRAMS = 1000, 2_000_000
COLUMNS = 4096
#: The lowest similarity at which equal parts hold several n-grams.
PARTS_FROM = 86
#: Ranges of n-gram hashes in which common n-grams are counted, and the bits below a range's number.
GRAM_RANGES, RANGE_SHIFT = 1 << 22, np.uint64(42)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word ``n``-grams; a shorter text is one n-gram as a whole."""
    words = text.translate(TO_LOWER).split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(codes):
        return codes
    width = min(n, len(codes))
    grams = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        grams = mix(grams + codes[i:i + len(grams)])
    return np.unique(grams)


@lru_cache
def size_classes(percent: int) -> tuple[list[int], list[int]]:
    """Lower bounds of the size classes, and by how many n-grams linked sets of a class may
    differ. Below the first bound only equal sets are similar enough."""
    bounds = [next(s for s in range(1, 200) if s * (100 - percent) >= percent)]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 2, bounds[-1] * 3 // 2))
    return bounds, [(upper - 1) * (100 - percent) // percent for upper in bounds[1:]]


def front_grams(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The first n-grams of a set, as many as similar sets can't all miss.

    The order is by hash, with ``common`` n-grams last, so few unrelated texts meet. The top
    bit of a returned value marks a common n-gram: numeric order is that common order.
    """
    count = len(grams) - -(-percent * len(grams) // 100) + 1
    placed = grams >> np.uint64(1) | common[grams >> RANGE_SHIFT].astype(np.uint64) << np.uint64(63)
    return np.sort(placed)[:count]


def common_grams(docs: DataFrame, n: int, one_in: int = 2500) -> np.ndarray:
    """Marks the hash ranges of n-grams that four texts hold, and at least one text in ``one_in``.

    All n-grams of all texts are counted, in ``GRAM_RANGES`` equal ranges of their hashes, so a
    table of fixed size holds the counts. What a range holds on average is not counted against it.
    The marks only decide an order: a rare n-gram in a marked range costs time, never a link.
    """
    least = max(4, -(-docs.count() // one_in))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GRAM_RANGES, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = np.concatenate([gram_set(t, n) for t in part])
                counts += np.bincount((found >> RANGE_SHIFT).astype(np.int64), minlength=GRAM_RANGES)
        pieces = [piece.tobytes() for piece in np.split(counts, 256)]
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        marks = np.packbits(counts >= least + int(counts.mean())).tobytes()
        return pd.DataFrame({"piece": group["piece"].iloc[:1], "marks": [marks]})

    marked = docs.select("text").mapInArrow(count, "piece int, counts binary").groupBy("piece").applyInPandas(mark, "piece int, marks binary")
    common = np.zeros((256, GRAM_RANGES // 256), bool)
    for piece, marks in marked.collect():
        common[piece] = np.unpackbits(np.frombuffer(marks, np.uint8))
    return common.ravel()


def part_hashes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes such that two sets that reach ``percent`` similarity share at least one.

    A set belongs to the class of its size, and to the one below if a partner may be there.
    Where few differences are possible, three equal parts are hashed together. Otherwise
    single parts are, with spare ones so that parts of under two n-grams, which unrelated
    texts share by chance, can be left out; a set with more of those than spares keeps them.
    """
    bounds, differences = size_classes(percent)
    own = bisect_right(bounds, len(grams)) - 1
    found = []
    for k in range(own, -1, -1):
        if k < own and 100 * (bounds[k + 1] - 1) < percent * len(grams):
            break
        most = differences[k]
        few = most <= 3
        count = most + (3 if few else 3 + most // 8)
        edges = np.searchsorted(grams, np.arange(count, dtype=np.uint64) * np.uint64(2**64 // count))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
        edges = np.append(edges, len(grams))
        parts = mix((sums[edges[1:]] - sums[edges[:-1]]) + mix(np.arange(count, dtype=np.uint64) + np.uint64(k << 32)))
        if few:
            found.append(np.array([mix(parts[list(c)]).sum(dtype=np.uint64) for c in combinations(range(count), 3)]))
        else:
            full = np.diff(edges) > 1
            found.append(parts[full] if (~full).sum() < count - most else parts)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def similar(sets: list[np.ndarray], needed: np.ndarray, left: np.ndarray,
            right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the overlap of a set of ``left`` and one of ``right`` reaches ``needed``.

    N-grams of a single set are left out; the rest form columns of the incidence matrix,
    multiplied and added up block by block. After each block, rows drop out that can't reach
    what they need even if all columns to come agree. Returns the rows left and their matrix.
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = int(columns[-1]) + 1 if len(columns) else 0
    to_come = np.bincount(rows, minlength=len(sets))
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, width, COLUMNS):
        low, high = np.searchsorted(columns, [start, start + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, width - start)), np.float32)
        block[rows[low:high], columns[low:high] - start] = 1
        overlap += block[left] @ block[right].T
        to_come -= np.bincount(rows[low:high], minlength=len(sets))
        keep = (overlap + np.minimum(to_come[left][:, None], to_come[right][None, :]) >= needed).any(axis=1)
        overlap, needed, left = overlap[keep], needed[keep], left[keep]
    return left, (overlap >= needed) & (left[:, None] != right[None, :])


def overlap_needed(sizes: np.ndarray, percent: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest ``o`` with 100 * o >= percent * (a + b - o), for sizes ``a`` and ``b``."""
    return percent * (sizes[left][:, None] + sizes[right][None, :]) / (100 + percent) - 1e-6


def linked(sets: list[np.ndarray], percent: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect whatever the pairs of similar sets of ``left`` and ``right`` connect."""
    sizes = np.array([len(s) for s in sets])
    left, found = similar(sets, overlap_needed(sizes, percent, left, right), left, right)
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    edges = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(found))):
        a, b = int(left[i]), int(right[j])
        if root(a) != root(b):
            parent[root(a)] = root(b)
            edges.append((a, b))
    return edges


def beyond_fronts(fronts: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The most n-grams that two sets can share behind the end of the front that ends first."""
    ends = np.array([front[-1] for front in fronts])

    def rest(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.stack([sizes[i] - np.searchsorted(fronts[i], ends[other]) for i in own])

    return np.minimum(rest(left, right), rest(right, left).T)


def with_partner(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of a block that may reach ``percent`` with another, judged by ``front_grams`` alone.

    Up to the end of the front that ends first, both fronts hold all that the sets share.
    Behind it they share at most what the one with less left still has. ``parts`` holds the
    upper half of each hash; where that makes n-grams of a set equal, as many more may be shared.
    """
    group = group.drop_duplicates("digest").reset_index(drop=True)
    own, sizes = group["own"].to_numpy(), group["size"].to_numpy()
    left, right = (np.flatnonzero(own == group[c].iat[0]) for c in ("a", "b"))
    if not len(left) or not len(right):
        return group.loc[[], ["head", "a", "b", "own", "digest"]]
    fronts = [np.asarray(front, np.int32).view(np.uint32) for front in group["parts"]]
    equal = np.array([len(front) - len(np.unique(front)) for front in fronts])
    needed = (overlap_needed(sizes, percent, left, right) - beyond_fronts(fronts, sizes, left, right)
              - np.minimum(equal[left][:, None], equal[right][None, :]))
    left, found = similar(fronts, needed, left, right)
    some = np.union1d(left[found.any(axis=1)], right[found.any(axis=0)])
    return group.loc[some, ["head", "a", "b", "own", "digest"]]


def near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """One row per document with ``n_shingles`` and ``component_id``.

    Documents link when their sets of word ``n``-grams (A-Z in lower case, ASCII white space
    between words) have a Jaccard similarity of at least ``percent``. ``component_id`` is the
    smallest id that links lead to, the document's own included. The join is exact.

    Equal sets count as one. Sets that share a part hash meet in groups, which are cut into
    blocks of bounded size; each block returns only links that connect something new, so a
    group of ``m`` near copies never yields ``m * m`` rows. A text shorter than ``n`` words is
    one n-gram; null and empty texts have none and link with nothing. Null ids are kept and
    rank last. Adds ``_doc`` and ``_body``, which tell rows apart whose ids repeat.
    """
    by_parts = percent >= PARTS_FROM
    common = docs.sparkSession.sparkContext.broadcast(None if by_parts else common_grams(docs, n))

    @F.arrow_udf(SET)
    def grams(text: pa.Array) -> pa.Array:
        rows = []
        for part in slices(text):
            for t in part:
                found = gram_set(t, n)
                digest = blake2b(found.tobytes(), digest_size=16).digest()
                meet = part_hashes(found, percent) if by_parts else front_grams(found, percent, common.value)
                rows.append((len(found), digest, int.from_bytes(digest[:8], "little", signed=True), meet.view(np.int64)))
        size, digest, key, parts = zip(*rows) if rows else [()] * 4
        ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(key, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *parts])))],
            ["size", "digest", "key", "parts"])

    keyed = row_key(docs.select("doc_id", "text"))
    sets = written(keyed.withColumn("_set", grams("text")).select("_doc", "_body", "_set.*"), "gram_sets")
    first = F.min(F.struct(F.col("_doc").isNull().alias("unnamed"), "_doc", "_body")).alias("first")
    classes = sets.where(F.col("size") > 0).groupBy("digest", "key").agg(first, F.max("size").alias("size"))
    parts = sets.select("key", F.explode("parts").alias("part"))
    heads = written(parts.groupBy("part").agg(F.min("key").alias("head"), F.max("key").alias("top"))
                    .where(F.col("head") != F.col("top")).select("part", "head"), "heads")
    members = parts.join(broadcast_if_small(heads), "part").select("head", "key").distinct().join(classes, "key")
    members = written(members, "groups")
    # A set's nearest sizes in the group tell whether any partner can be similar enough. A group has few
    # sizes, however many members, so they are counted first.
    by_size = Window.partitionBy("head").orderBy("size")
    fits = ((F.col("count") > 1) | (100 * F.lag("size").over(by_size) >= percent * F.col("size"))
            | (100 * F.col("size") >= percent * F.lead("size").over(by_size)))
    sizes = members.groupBy("head", "size").count().withColumn("_fits", fits).where(~F.col("_fits")).select("head", "size")
    members = members.join(broadcast_if_small(written(sizes, "lone_sizes")), ["head", "size"], "left_anti")
    blocks = members.groupBy("head").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = (members.join(blocks, "head")
              .withColumn("own", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("head", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "digest",
                      "first._doc", "first._body"))
    if not by_parts:
        halves = F.transform("parts", lambda part: F.shiftright(part, 32).cast("int")).alias("parts")
        fronts = sets.select("digest", "size", halves).join(broadcast_if_small(
            placed.select("digest").distinct()), "digest", "left_semi").dropDuplicates(["digest"])
        kept = placed.select("head", "a", "b", "own", "digest")
        partners = kept.join(fronts, "digest").groupBy("head", "a", "b").applyInPandas(
            lambda group: with_partner(group, percent), kept.schema)
        placed = written(partners.join(classes, "digest").select(*kept.columns, "first._doc", "first._body"), "partners")
    wanted = broadcast_if_small(placed.select("_doc", "_body").distinct())
    texts = keyed.join(wanted, same_row(keyed, wanted), "left_semi")
    rows = placed.join(texts, same_row(placed, texts)).select("head", "a", "b", "own", "digest", "text")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("digest")
        own, digests = group["own"].to_numpy(), group["digest"].tolist()
        a, b = group["a"].iat[0], group["b"].iat[0]
        found = linked([gram_set(t.encode(), n) for t in group["text"]], percent,
                       np.flatnonzero(own == a), np.flatnonzero(own == b))
        return pd.DataFrame([(digests[i], digests[j]) for i, j in found], columns=["u", "v"])

    links = rows.groupBy("head", "a", "b").applyInPandas(link, "u binary, v binary")
    found = components(links)
    leaders = found.join(classes, found["node"] == classes["digest"]).groupBy("root").agg(F.min("first").alias("leader"))
    joined = classes.join(found.join(leaders, "root"), F.col("node") == F.col("digest"), "left").select(
        "digest", F.coalesce("leader", "first").alias("leader"))
    return sets.join(joined, "digest", "left").select(
        F.col("_doc").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("leader._doc")).otherwise(F.col("_doc")).alias("component_id"),
        "_doc", "_body", F.col("leader._body").alias("_leader"))


def keep_one(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps its smallest id.

    Rows without words all stay, repeated ones too.
    """
    groups = written(near_duplicates(docs, n, percent).where(F.col("n_shingles") > 0).withColumn(
        "_first", F.col("component_id").eqNullSafe(F.col("doc_id")) & (F.col("_leader") == F.col("_body")))
        .groupBy("_doc", "_body", "_first").count(), "near_duplicates")
    others = broadcast_if_small(groups.where(~F.col("_first")))
    repeated = broadcast_if_small(groups.where(F.col("_first") & (F.col("count") > 1)))
    keyed = packed_rows(docs)
    kept = keyed.join(others, same_row(keyed, others), "left_anti")
    once = kept.join(repeated, same_row(kept, repeated), "left_anti")
    again = kept.join(repeated, same_row(kept, repeated), "left_semi").dropDuplicates(["_doc", "_body"])
    return once.unionByName(again).select("row.*")
