"""Streaming versions of the incremental jobs.

Sources are folders that receive Parquet files over time. Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left off,
and every sink is idempotent per micro-batch: a batch that is replayed after a
failure rewrites or re-merges the same rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedupe import latest_per_key
from ..operators.upsert import merge_changes
from ..sinks import files
from ..sinks.tables import PartitionedTable


def stream_source(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files arriving in ``folder``, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def export_new_days(spark: SparkSession, source: str, schema, dest: str, checkpoint: str,
                    key: str = "created_at_date", max_files_per_trigger: int | None = None,
                    trigger_once: bool = True) -> StreamingQuery:
    """Export each arriving micro-batch as CSV folders per day key, with a manifest per batch.

    Batch ``b`` is written to ``<dest>/batch=<b>/<key>=<day>/`` and its per-day counts
    to ``<dest>/_manifest/batch_id=<b>``, both overwritten when a batch is replayed, so
    every input row is exported exactly once across restarts.
    """
    def write_batch(df: DataFrame, batch_id: int) -> None:
        out = f"{dest}/batch={batch_id}"
        # No shuffle by day: every task writes its own part of each day, so a day holding
        # most of a batch is still written in parallel.
        (files.flatten_for_csv(df).write.mode("overwrite").partitionBy(key)
              .options(**files.DEFAULT.write_options).csv(out))
        counts = (df.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count(F.lit(1)).alias("row_count")))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{dest}/_manifest/batch_id={batch_id}")

    stream = stream_source(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def exported_day_counts(spark: SparkSession, dest: str, key: str = "created_at_date") -> DataFrame:
    """Rows exported per day key across all batches, from the per-batch manifests."""
    m = spark.read.parquet(f"{dest}/_manifest")
    return m.groupBy(key).agg(F.sum("row_count").alias("row_count"))


def upsert_changes(spark: SparkSession, source: str, schema, table: PartitionedTable, checkpoint: str,
                   key: str = "payment_id", seq: str = "change_seq",
                   max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep a current-state table up to date from a change-log stream (see operators.upsert).

    A batch that runs again after a restart changes nothing. The table has to outlive the checkpoint:
    a stream that continues with an empty table would lack what earlier batches held.
    """
    def merge_batch(df: DataFrame, batch_id: int) -> None:
        merge_changes(table, df, key, seq)

    stream = stream_source(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def running_totals(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                   keys: list[str], amount: str = "amount", max_files_per_trigger: int | None = None,
                   trigger_once: bool = True) -> StreamingQuery:
    """Running row counts and amount sums per key, kept in a results table.

    The aggregation state lives in the checkpoint; each micro-batch appends the
    groups it changed, tagged with the batch id, and reading the table takes each
    group's row of the latest batch. No row is dropped for lateness.
    """
    def write_updates(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream = stream_source(spark, source, schema, max_files_per_trigger)
    agg = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("invoices"),
                                    F.sum(amount).cast("decimal(28,2)").alias(amount))
    writer = (agg.writeStream.outputMode("update").foreachBatch(write_updates)
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_running_totals(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The results table: each group's values from the latest batch that changed it."""
    t = spark.read.parquet(target)
    return latest_per_key(t, keys, [F.col("batch_id").desc()]).drop("batch_id")


def hourly_counts(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                  event_time: str = "updated_at", lateness: str = "6 hours",
                  max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Changes per event-time hour, emitted once an hour closes after the lateness allowance.

    Rows arriving after their hour has closed are dropped by the watermark.
    """
    stream = stream_source(spark, source, schema, max_files_per_trigger)
    agg = (stream.withWatermark(event_time, lateness)
                 .groupBy(F.window(event_time, "1 hour").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("changes"))
                 .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                         "changes"))
    writer = (agg.writeStream.outputMode("append").format("parquet").option("path", target)
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
