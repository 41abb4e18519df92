"""Cut a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from .texts import unpacked, written

#: Bits of a content hash, then as many of a hash of the row's number.
ALL_BITS = 128


def _directory(rows: DataFrame, depth: int, bits: int, max_bytes: int) -> DataFrame:
    """Map hash prefixes of ``depth + bits`` bits to the shard each belongs to.

    Sizes are summed for every prefix from ``depth`` bits on. A shard is the shortest
    prefix that fits: all shorter ones were too large and had to split. ``shard`` is null
    where even the full prefix is too large.
    """
    slots = (rows.groupBy(F.substring("_bits", 1, depth + bits).alias("slot"))
             .agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("docs")))
    slots = written(slots, "shard_slots")
    names = slots.withColumn("n", F.explode(F.sequence(F.lit(depth), F.lit(depth + bits)))).withColumn(
        "name", F.expr("substring(slot, 1, n)"))
    fitting = (names.groupBy("name").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1)))
    chosen = (names.select("slot", "name").join(fitting, "name").groupBy("slot").agg(
        F.min(F.struct(F.length("name").alias("n"), F.col("name").alias("shard"), "shard_bytes", "shard_docs"))
        .alias("of")).select("slot", "of.shard", "of.shard_bytes", "of.shard_docs"))
    return written(slots.select("slot").join(chosen, "slot", "left"), "shard_directory")


def assign_shards(docs: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """Give every document a shard whose texts take at most ``max_bytes`` of UTF-8.

    A directory maps hash prefixes to shards. A shard over the limit splits on one more
    bit, and only such a shard does, until all fit. Adds ``shard`` (its hash prefix in 0
    and 1, empty for a single shard), ``shard_bytes`` and ``shard_docs``; columns of these
    names are replaced.

    The hash covers id and text. Equal rows share it, so a hash of the row's number follows
    for copies that alone exceed the limit. A text longer than the limit gets a shard of
    its own. Null texts take no bytes. An empty table returns no rows.
    """
    own = ("shard", "shard_bytes", "shard_docs")
    hashes = F.concat(*(F.lpad(F.bin(h), ALL_BITS // 2, "0") for h in (
        F.xxhash64("doc_id", "text"), F.xxhash64(F.monotonically_increasing_id()))))
    rows = written(docs.select(F.struct(*docs.columns).alias("row"), hashes.alias("_bits"),
                               F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes")), "shard_rows")
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    bits = math.ceil(math.log2(max(1, total / max_bytes))) + 6
    placed, depth, rest = [], 0, rows.select("_bits", "_bytes")
    while True:
        step = min(bits, ALL_BITS - depth)
        directory = _directory(rest, depth, step, max_bytes)
        depth += step
        placed.append((depth, directory.where(F.col("shard").isNotNull())))
        full = directory.where(F.col("shard").isNull()).select("slot")
        if depth == ALL_BITS or full.isEmpty():
            break
        rest = (rest.withColumn("slot", F.substring("_bits", 1, depth))
                .join(broadcast_if_small(full), "slot", "left_semi").select("_bits", "_bytes"))
    result = rows.withColumns({"shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long"),
                               "shard_docs": F.lit(None).cast("long")})
    for depth, directory in placed:
        entry = broadcast_if_small(directory.select("slot", *[F.col(c).alias(f"_{c}") for c in own]))
        result = (result.withColumn("slot_", F.substring("_bits", 1, depth))
                  .join(entry, F.col("slot_") == F.col("slot"), "left")
                  .withColumns({c: F.coalesce(c, f"_{c}") for c in own})
                  .drop("slot", "slot_", *[f"_{c}" for c in own]))
    return unpacked(result, [c for c in docs.columns if c not in own], {c: F.col(c) for c in own})
