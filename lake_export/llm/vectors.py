"""Embeddings as vectors of whole numbers, on which sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled entries reach at most this size, so squared distances of 256 dimensions fit a long.
LARGEST = 1 << 26


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each entry ``x``, as longs.

    Null for a null vector and for one with an entry that is null, not finite or so large
    that its scaled value exceeds ``LARGEST``.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays without nulls as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1 if len(flat) else 0)
