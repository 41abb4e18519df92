"""Drop lines that many documents repeat, looked up in levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .texts import LOWER, SPACES, UPPER, packed_rows, unpacked, written

#: The id of a document without one: below every real id.
NO_ID = -(2**63)


class LineRuns:
    """An index of line hashes that grows by batches.

    Each batch adds one run: a Parquet table sorted by hash with the number of documents
    that hold a line and the largest of their ids. When a level has ``fanout`` runs, they
    merge into one run of the next level, so ``n`` batches leave about ``fanout * log(n)``
    runs and each entry is rewritten once per level.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[str]] = []

    def _write(self, entries: DataFrame) -> str:
        path = run_dir(self.spark, "line_runs")
        entries.sortWithinPartitions("h1", "h2").write.parquet(path)
        return path

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy("h1", "h2")
                .agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc")))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (``h1``, ``h2``, ``doc``). A document belongs to one batch."""
        run = self._write(lines.select("h1", "h2", "doc").distinct().groupBy("h1", "h2")
                          .agg(F.count("*").alias("docs"), F.max("doc").alias("last_doc")))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run = self._write(self._merged(self.levels[level]))
            self.levels[level] = []
            level += 1

    def admit(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """Anti-join a batch with the runs, add the lines that stay, and return those.

        Each run is asked on its own, without merging: a line whose ``min_docs`` documents
        are spread over several runs stays until they merge, or until ``without_repeated``.
        Lines that leave need not be added, as a run already holds enough of their kind.
        """
        paths = self._paths()
        if paths:
            lines = written(_anti_join(lines, self.spark.read.parquet(*paths), min_docs), "line_hashes")
        self.add(lines)
        return lines

    def without_repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """Anti-join ``lines`` with all runs together: a line leaves where ``min_docs``
        documents hold it and a larger id than its own is among them."""
        paths = self._paths()
        return _anti_join(lines, self._merged(paths), min_docs) if paths else lines

    def _paths(self) -> list[str]:
        return [p for level in self.levels for p in level]


def _anti_join(lines: DataFrame, entries: DataFrame, min_docs: int) -> DataFrame:
    repeated = (entries.where(F.col("docs") >= min_docs)
                .select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), "last_doc"))
    return lines.join(repeated, (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2"))
                      & (F.col("doc") < F.col("last_doc")), "left_anti")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 6) -> DataFrame:
    """Remove lines found in ``min_docs`` documents or more from all but the largest id.

    Lines compare without outer ASCII white space and with A-Z in lower case; those shorter
    than ``min_chars`` code points always stay. Returns every input row with the remaining
    lines in ``text`` and the counts ``n_lines`` and ``n_dropped`` (columns of these names
    are replaced). A null text counts as one empty line and comes back empty; a document
    whose lines all go keeps its row with an empty text; a null id ranks below all others.

    Documents enter the runs in ``batches``, largest ids first. A batch loses the lines
    that the runs know as repeated and adds the rest. Lines that became common only after
    their own batch leave in a last anti-join. The number of batches changes no result.

    Only hashes and line numbers of long lines are shuffled by line; the texts meet the
    numbers of those that stay in one join.
    """
    spark = docs.sparkSession
    keyed = packed_rows(docs).withColumn("_doc", F.coalesce("_doc", F.lit(NO_ID)))
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)

    def is_long(line: Column) -> Column:
        return F.char_length(F.btrim(line, F.lit(SPACES))) >= min_chars

    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    long_lines = written(
        keyed.select("_doc", "_body", F.posexplode(lines).alias("pos", "line")).where(is_long(F.col("line")))
        .select(F.col("_doc").alias("doc"), F.col("_body").alias("body"), "pos",
                F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")), "line_hashes")
    runs = LineRuns(spark)
    shares = [i / batches for i in range(1, batches)]
    cuts = long_lines.select(F.col("doc").cast("double")).approxQuantile("doc", shares, 0.01) if shares else []
    batch = sum(((F.col("doc") <= cut).cast("int") for cut in cuts), F.lit(0))
    admitted = [runs.admit(long_lines.where(batch == i), min_docs) for i in range(len(cuts) + 1)]
    rest = reduce(DataFrame.unionByName, admitted)
    # Single rows are smaller than partly collected sets, so they move before they are grouped.
    kept = (runs.without_repeated(rest, min_docs).select("doc", "body", "pos").repartition("doc", "body")
            .groupBy("doc", "body").agg(F.collect_set("pos").alias("_kept")))
    joined = keyed.join(kept, (F.col("_doc") == F.col("doc")) & (F.col("_body") == F.col("body")), "left").select(
        "row", "_kept", lines.alias("_lines"))
    numbers = F.sequence(F.lit(0), F.size("_lines") - 1)
    long_numbers = F.filter(numbers, lambda p: is_long(F.get("_lines", p)))
    dropped = F.array_except(long_numbers, F.coalesce("_kept", F.array().cast("array<int>")))
    rest = F.transform(F.array_except(numbers, dropped), lambda p: F.get("_lines", p))
    size = F.size("_lines").cast("long")
    return unpacked(joined.withColumn("_rest", rest), docs.columns, {
        "text": F.array_join("_rest", "\n"), "n_lines": size, "n_dropped": size - F.size("_rest")})
