"""Exact k-means on whole-number vectors that rescans only vectors whose bounds expire."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import written
from .vectors import matrix

#: Entries of all vectors in one block; a block is read and updated as a whole.
BLOCK_ENTRIES = 1 << 19

#: Bounds give way by this share, far more than rounding takes.
SLACK = 1e-9

STATE = "block long, cluster binary, due binary, member binary, heap_sizes array<int>, moved array<long>"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring vectors: their ids, and their entries as packed 32-bit numbers."""
    for batch in batches:
        if batch.num_rows:
            entries = matrix(batch.column(1)).astype(np.int32)
            step = max(1, BLOCK_ENTRIES // max(1, entries.shape[1]))
            for start in range(0, batch.num_rows, step):
                ids = batch.column(0).slice(start, step)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([entries[start:start + step].tobytes()])], ["ids", "entries"])


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances as exact longs, a column for each centroid."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class _Heaps:
    """One heap for each cluster of a block: its vectors by the drift at which their bounds expire.

    A vector is sure of its centroid while the gap between the second nearest and its own exceeds
    what the centroids have drifted since it was measured. Its place in the heap is that gap plus
    the cluster's drift at the time, so drifting centroids move no entry.
    """

    def __init__(self, row: dict | None, n: int, k: int):
        self.cluster = np.full(n, -1, dtype=np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
        if row:
            self.cluster = np.frombuffer(row["cluster"], dtype=np.int32).copy()
            pairs = zip(np.frombuffer(row["due"]).tolist(), np.frombuffer(row["member"], dtype=np.int32).tolist())
            self.heaps = [[next(pairs) for _ in range(size)] for size in row["heap_sizes"]]

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Take out the vectors whose gap the drift of their cluster has used up."""
        if self.cluster.min(initial=0) < 0:
            return np.arange(len(self.cluster))
        out = []
        for heap, moved in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= moved * (1 + SLACK):
                out.append(heapq.heappop(heap)[1])
        return np.array(out, dtype=np.int64)

    def rescan(self, x: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Assign expired vectors anew; return what each cluster gains in sums and members."""
        at = self.expired(drift)
        gains = np.zeros((len(centroids), x.shape[1] + 1), dtype=np.int64)
        if not len(at):
            return gains
        near = x[at].astype(np.int64)
        distances = _distances(near, centroids)
        nearest = distances.argmin(axis=1)  # of equally near ones the first
        own = distances[np.arange(len(at)), nearest]
        others = distances.astype(float)
        others[np.arange(len(at)), nearest] = np.inf
        gap = np.sqrt(others.min(axis=1)) * (1 - SLACK) - np.sqrt(own) * (1 + SLACK)
        for due, member, cluster in zip((gap + drift[nearest]).tolist(), at.tolist(), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], (due, member))
        with_one = np.hstack([near, np.ones((len(at), 1), dtype=np.int64)])
        before = self.cluster[at]
        for c in range(len(centroids)):
            gains[c] = with_one[(nearest == c) & (before != c)].sum(axis=0) - with_one[(before == c) & (nearest != c)].sum(axis=0)
        self.cluster[at] = nearest
        return gains

    def row(self) -> dict:
        pairs = [pair for heap in self.heaps for pair in heap]
        return {"cluster": self.cluster.tobytes(), "due": np.array([p[0] for p in pairs]).tobytes(),
                "member": np.array([p[1] for p in pairs], dtype=np.int32).tobytes(), "heap_sizes": [len(h) for h in self.heaps]}


class Clustering(NamedTuple):
    """Vectors by nearest centroid, and the centroids themselves."""

    rows: DataFrame         #: ``id``, ``cluster`` and ``distance`` (squared) of every vector
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int = 10) -> Clustering:
    """Move the centroids ``starts`` through ``rounds`` rounds, then assign every vector once more.

    ``vectors`` has ``id`` (any type) and ``x``, an array of longs from ``whole_numbers`` as long as the
    starts; other columns are ignored. A round assigns each vector to its nearest centroid (of equally near
    ones the first) and replaces each centroid that has vectors by their mean, rounded down per component.
    All of it is exact. Repeated rows each count. No vectors, or no starts, give no rows.

    Vectors lie in blocks that stay where they are, kept on the executors' disks and rebuilt from written
    files if one is lost. What moves between rounds is small: each block's heaps, written every round, and
    the change of every cluster's sum, added up per task and then by Spark.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["id"].dataType.simpleString()
    out = f"id {id_type}, cluster int, distance long"
    if not starts:
        return Clustering(spark.createDataFrame([], out), [])
    k, dims = len(starts), len(starts[0])
    packed = written(vectors.select("id", "x").mapInArrow(_pack, f"ids array<{id_type}>, entries binary")
                     .withColumn("block", F.monotonically_increasing_id()), "cluster_blocks")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = packed.repartition(parts, "block").persist(StorageLevel.DISK_ONLY)

    def entries(row: dict) -> np.ndarray:
        return np.frombuffer(row["entries"], dtype=np.int32).reshape(-1, dims)

    def assign(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gained = np.zeros((k, dims + 1), dtype=np.int64)
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    x = entries(row)
                    heaps = _Heaps(row if "due" in row else None, len(x), k)
                    gained += heaps.rescan(x, centroids, drift)
                    yield pa.RecordBatch.from_pylist([heaps.row() | {"block": row["block"], "moved": None}], schema)
            if gained.any():
                yield pa.RecordBatch.from_pylist([dict.fromkeys(schema.names) | {"moved": gained.ravel().tolist()}], schema)

        schema = pa.schema([("block", pa.int64()), ("cluster", pa.binary()), ("due", pa.binary()), ("member", pa.binary()),
                            ("heap_sizes", pa.list_(pa.int32())), ("moved", pa.list_(pa.int64()))])
        return written(rows.mapInArrow(step, STATE), "cluster_heaps")

    def with_state(state: DataFrame) -> DataFrame:
        """Blocks beside their heaps; only the heaps are dealt out, to where the blocks are."""
        heaps = state.where(F.col("block").isNotNull()).drop("moved")
        return blocks.drop("ids").join(heaps.hint("shuffle_hash"), "block")

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = np.frombuffer(batch.column("entries")[i].as_py(), dtype=np.int32).reshape(-1, dims)
                cluster = np.frombuffer(batch.column("cluster")[i].as_py(), dtype=np.int32)
                ids = batch.column("ids").slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(cluster), pa.array(((x - centroids[cluster]) ** 2).sum(axis=1))], ["id", "cluster", "distance"])

    centroids, drift = np.array(starts, dtype=np.int64), np.zeros(k)
    sums = np.zeros((k, dims + 1), dtype=np.int64)
    state = None
    for turn in range(rounds + 1):
        state = assign(blocks.drop("ids") if state is None else with_state(state), centroids, drift)
        if turn == rounds:
            break
        cells = state.select(F.posexplode("moved").alias("cell", "v")).groupBy("cell").agg(F.sum("v")).collect()
        sums += np.array([v for _, v in sorted(cells)] or np.zeros(sums.size), dtype=np.int64).reshape(sums.shape)
        new = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
        moves = np.sqrt(((new - centroids) ** 2).sum(axis=1)) * (1 + SLACK)
        if not moves.any():
            break
        drift = drift + moves + [np.delete(moves, c).max(initial=0) for c in range(k)]
        centroids = new
    last = state.where(F.col("block").isNotNull()).select("block", "cluster")
    rows = written(blocks.join(last.hint("shuffle_hash"), "block").mapInArrow(distances, out), "clusters")
    blocks.unpersist()
    return Clustering(rows, centroids.tolist())
