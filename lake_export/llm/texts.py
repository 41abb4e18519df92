"""What the corpus operators share: ASCII word rules, written tables, Arrow text slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

#: Space, tab, newline, vertical tab, form feed and carriage return. bytes.split() uses the same set.
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())

#: Text that one step of a Python worker holds as word lists.
SLICE_BYTES = 2 << 20


def row_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_doc`` (the id) and ``_body`` (a hash of the text): equal rows only share both."""
    return docs.withColumns({"_doc": F.col("doc_id"), "_body": F.xxhash64(F.col(text))})


def packed_rows(docs: DataFrame) -> DataFrame:
    """``row``, all columns of ``docs`` as a struct so that none of them clashes, with ``_doc`` and ``_body`` of ``row_key``."""
    return row_key(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))).select("row", "_doc", "_body")


def unpacked(rows: DataFrame, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """The ``columns`` inside ``row`` and the ``added`` ones, which take the place of columns of their names."""
    named = {c: F.col("row").getField(c) for c in columns} | added
    return rows.select(*[column.alias(name) for name, column in named.items()])


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``row_key`` columns that also matches null ids."""
    return left["_doc"].eqNullSafe(right["_doc"]) & (left["_body"] == right["_body"])


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored as Parquet in the cluster's shared folder and read back.

    Later stages read the files, so a lost executor costs a reread, not a recomputation.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spans(sizes: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First and last (excluded) row of successive runs of rows whose ``sizes`` add up to about ``size``."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Cut an Arrow text column into lists of about ``size`` bytes; null texts become empty."""
    column = column.cast(pa.binary())
    for start, stop in spans(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), size):
        yield [t or b"" for t in column.slice(start, stop - start).to_pylist()]
