"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from .texts import written

#: ASCII white space parts words.
WORD = r"[^\x20\x09-\x0D]+"

#: The random offset is one of so many steps between two whole numbers.
OFFSETS = 1 << 20


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """What each source should give: ``sizes`` (``source``, ``source_size``) with ``target`` added.

    Sources in order of their names, null last, weigh ``weights``, repeating, and share the sum
    of all sizes. None gives more than ``most`` times its size; what it can't give goes to the
    others by weight. ``num`` / ``den`` is the exact share of target and size: the copies of
    each document to expect. There is one row per source, so one task may order them.
    """
    whole = "decimal(38,0)"
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    limit, weight = F.col("source_size") * most, F.col("weight")
    # In order of limit / weight, each source that reaches its limit raises the level of the rest. The highest
    # level is the final one.
    filling = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("long"))
              .withColumn("level", F.struct((left / F.sum("weight").over(after)).alias("height"), left.alias("left"),
                                            F.sum("weight").over(after).alias("sharers")))
              .withColumn("level", F.max("level").over(everything)))
    full = limit <= weight * F.col("level.height")
    return levels.select(
        "source", "source_size",
        F.when(full, limit.cast("double")).otherwise(weight * F.col("level.left") / F.col("level.sharers")).alias("target"),
        F.when(full, F.lit(most)).otherwise(weight * F.col("level.left")).cast(whole).alias("num"),
        F.when(full, F.lit(1)).otherwise(F.col("level.sharers") * F.col("source_size")).cast(whole).alias("den"))


def mix_sources(docs: DataFrame, size: Column | None = None, weights: Sequence[int] = (1, 2, 3), most: int = 3,
                seed: int = 0) -> DataFrame:
    """Say how many copies of each document bring every ``source`` near its target size.

    Adds ``size`` (the words of ``text`` unless given), ``source_size``, ``target`` (see
    ``source_targets``) and ``copies``; columns of these names are replaced. All documents of a
    source expect the same number of copies. Their running sum, started at one random offset,
    gives a copy for each whole number that it passes, so no document gets more than ``most``.
    The sum runs from large to small documents: what a source gives then differs from its target
    by less than its largest document.

    The documents are sorted across all tasks, so a source may hold any share of them. Ties go by
    ``doc_id``; the offset depends on ``seed`` and the source's name alone, so reruns agree.
    Null texts and ids, repeated rows and empty tables are fine; a source without any words has
    target 0. All columns of ``docs`` travel along: pass few and join the texts later.
    """
    size = word_count(F.col("text")) if size is None else size
    rows = written(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "source", size.alias("size")), "mix_sizes")
    order = [F.col("source").asc_nulls_last(), F.desc("size"), F.col("doc.doc_id")]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "mix_order")
    # A row's place in its source: the source's rows in earlier parts, then those before it in its own.
    parts = placed.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    steps = (parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("p")
             .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
             .select(F.col("p.source").alias("of"), F.col("p.part").alias("in"), "before", "source_size", "target", "num", "den"))
    steps = broadcast_if_small(written(steps, "mix_steps"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS))

    def passed(rank: Column) -> Column:
        """Whole numbers up to ``rank`` * ``num`` / ``den`` plus the offset; whole-number arithmetic throughout."""
        total = rank.cast("decimal(20,0)") * F.col("num") * OFFSETS + offset * F.col("den")
        return F.floor(total / (F.col("den") * OFFSETS))

    rank = F.col("before") + F.col("at")
    mixed = placed.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    copies = F.when(F.col("source_size") > 0, passed(rank + 1) - passed(rank)).otherwise(0).cast("long")
    own = ("size", "source_size", "target", "copies")
    return mixed.withColumn("copies", copies).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in own], *own)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mix_sources`` as often as ``copies`` says, numbered by ``copy`` from 1."""
    return mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
