"""Format conversations of typed content parts into one training text each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template. Every ``|`` of a text is escaped, so none can occur inside one.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

PARTS = ("array<struct<kind: string, text: string, ref: string, "
         "width: int, height: int, seconds: double, pages: int>>")


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each backslash and bar."""
    return F.regexp_replace(text, r"([\\|])", r"\\$1")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """A parts array that holds one text part; null becomes empty text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"))).cast(PARTS)


def part_tokens(part: Column, patch: int, audio_rate: int, page_tokens: int) -> Column:
    """Tokens that a placeholder expands to: image patches, audio frames or page tokens."""
    measure = lambda field: F.coalesce(part[field].cast("double"), F.lit(0.0))
    image = F.ceil(measure("width") / patch) * F.ceil(measure("height") / patch)
    return (F.when(part["kind"] == "image", image)
            .when(part["kind"] == "audio", F.ceil(measure("seconds") * audio_rate))
            .when(part["kind"] == "document", (measure("pages") * page_tokens).cast("long"))
            .otherwise(F.lit(0)).cast("long"))


def format_chats(turns: DataFrame, patch: int = 14, audio_rate: int = 25, page_tokens: int = 256) -> DataFrame:
    """One row per ``conv_id`` from rows of (``conv_id``, ``turn``, ``role``, ``parts``).

    Each part is visited in order: a text part gives its escaped text; an image, audio or
    document part gives a placeholder ``<|kind|>`` and an entry of ``attachments`` (turn,
    kind, reference, expanded tokens). Unknown kinds and null parts give nothing.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``segments`` (the formatted text in
    pieces, each with ``loss`` true where a model is trained on it: what assistants say),
    ``attachments`` and ``attachment_tokens``. Turns sort by number, ties by role and
    text; repeated rows stay repeated turns; null roles are empty; rows without a
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    other = lambda p: p["kind"].isin("image", "audio", "document")
    said = lambda p: (F.when(p["kind"] == "text", escaped(F.coalesce(p["text"], F.lit(""))))
                      .when(other(p), F.concat(F.lit("<|"), p["kind"], F.lit("|>"))).otherwise(F.lit("")))
    parts = F.coalesce("parts", F.array().cast(PARTS))
    visited = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, said), "").alias("body"),
        F.transform(F.filter(parts, lambda p: F.coalesce(other(p), F.lit(False))), lambda p: F.struct(
            F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            part_tokens(p, patch, audio_rate, page_tokens).alias("tokens"))).alias("attached"))
    chats = visited.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "body", "attached"))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE)), F.lit(False)),
        segment(t["body"], t["role"] == "assistant"),
        segment(F.lit(END + "\n"), F.lit(False)))))
    return (chats.withColumn("segments", segments)
            .withColumn("attachments", F.flatten(F.col("turns.attached")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "attachments",
                    F.aggregate("attachments", F.lit(0).cast("long"),
                                lambda n, a: n + a["tokens"]).alias("attachment_tokens")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of structs (``role``, ``text``)."""
    chunks = F.split(formatted, r"<\|end\|>\n", -1)
    full = F.slice(chunks, F.lit(1), F.size(chunks) - 1)
    return F.transform(full, lambda c: F.struct(
        unescaped(F.substring_index(F.substring(c, len(START) + 1, 2**31 - 1), MESSAGE, 1)).alias("role"),
        unescaped(F.substring_index(c, MESSAGE, -1)).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and without gaps."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
