"""A quality classifier: random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .statistics import document_counts
from .texts import written


def features(counts: Column) -> Column:
    """Document statistics as an array of doubles, from a ``document_counts`` struct."""
    words, chars = (F.greatest(counts[c], F.lit(1)).cast("double") for c in ("n_words", "word_chars"))
    lines = F.greatest(counts["n_lines"], F.lit(1))
    return F.array(
        F.log1p(counts["n_words"].cast("double")), F.log(chars / words), F.log1p(words / lines),
        F.sqrt(counts["n_symbols"] / words), F.sqrt(counts["n_marks"] / words), F.sqrt(counts["n_digits"] / chars),
        F.sqrt(counts["n_upper"] / chars), counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
        F.log(F.greatest(counts["n_distinct"], F.lit(1)) / F.sqrt(words)))


class QualityModel(NamedTuple):
    """Everything that scoring needs; a few hundred numbers, whatever the corpus size."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features, whose products approximate a Gaussian kernel; last a constant."""
        z = np.cos((x - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.values)


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1 if len(flat) else 0)


def normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y over ``rows`` (``x``, ``y``): summed inside each partition, then by cell."""
    width = len(model.phases) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            if batch.num_rows:
                z = model.expand(_matrix(batch.column(0)))
                total += z.T @ np.hstack([z, batch.column(1).to_numpy()[:, None]])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "v"])

    cells = (rows.select("x", "y").mapInArrow(sums, "cell long, v double")
             .groupBy("cell").agg(F.sum("v").alias("v")).toPandas())
    total = np.zeros(width * (width + 1))
    total[cells["cell"]] = cells["v"]
    total = total.reshape(width, width + 1)
    return total[:, :-1], total[:, -1]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (v1, w1, n1), (v2, w2, n2) = pools[-2:]
            pools[-2:] = [[(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]]
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def fit(rows: DataFrame, n_features: int = 128, width: float = 3.0, ridge: float = 1e-3, bins: int = 200,
        seed: int = 7) -> QualityModel:
    """Fit on all ``rows`` of features ``x``, label ``y`` (0 or 1) and ``fold`` (any integer).

    Three quarters of the rows fit the ridge regression, the rest calibrate it: their raw
    scores fall into ``bins`` equal steps, whose shares of label 1 are made monotone.
    """
    size = len(rows.select("x").first()[0])
    moments = rows.agg(F.count("*"), *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    rng = np.random.default_rng(seed)
    flat = QualityModel(np.array(moments[1:size + 1], float), np.array(moments[size + 1:], float),
                        rng.normal(size=(size, n_features)) / width, rng.uniform(0, 2 * np.pi, n_features),
                        np.zeros(n_features + 1), np.array([0.0]), np.array([0.5]))
    model = flat._replace(scale=np.where(flat.scale > 1e-9, flat.scale, 1.0))
    squares, products = normal_equations(rows.where(F.pmod("fold", F.lit(4)) != 0), model)
    count = max(squares[-1, -1], 1.0)
    model = model._replace(weights=np.linalg.solve(
        squares + ridge * count * np.diag([1.0] * n_features + [1e-6]), products))

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(x)))

    step = F.greatest(F.lit(0), F.least(F.lit(bins - 1), F.floor((raw("x") + 0.5) / 2 * bins)))
    shares = (rows.where(F.pmod("fold", F.lit(4)) == 0).groupBy(step.alias("step"))
              .agg(F.count("*").alias("n"), F.avg("y").alias("y")).orderBy("step").toPandas())
    if shares.empty:
        return model._replace(knots=np.array([0.0, 1.0]), values=np.array([0.0, 1.0]))
    values = isotonic(shares["y"].to_numpy(float), shares["n"].to_numpy(float))
    return model._replace(knots=(shares["step"].to_numpy(float) + 0.5) * 2 / bins - 0.5, values=values)


def score_documents(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """Score the quality of every document after learning from ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, the columns named in ``keep``, ``score`` (0 to 1, the calibrated
    share of label 1 among documents like it) and ``predicted`` (1 from 0.5 on). Only
    statistics of the text enter a score. Null texts count as empty and are scored; labels
    other than 0 and 1 and labels of unknown documents are ignored; several labels of one
    document count as one, their rounded mean; each row of a repeated id is scored. Without
    any usable label every score is 0.5.
    """
    measured = written(docs.select("doc_id", *keep, features(document_counts("text")).alias("x")), "statistics")
    one = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
           .agg(F.round(F.avg("quality")).alias("y")))
    rows = measured.select("doc_id", "x").join(one, "doc_id").withColumn("fold", F.xxhash64("doc_id"))
    labelled = written(rows, "labelled")
    model = None if labelled.isEmpty() else fit(labelled)

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(x)))

    return (measured.withColumn("score", score("x") if model else F.lit(0.5)).drop("x")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
