"""Several k-means models trained side by side over the same points, and how well each separates them.

One pass over the points serves all models.  A task adds up its points by
model and cluster, and only these sums leave it, so what is shuffled and what
the driver holds grow with the number of centres, not of points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.clustering import NEAREST_BLOCK_ROWS

SUMS_SCHEMA = "model int, cluster int, sums array<double>"


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _sums(points: DataFrame, models: dict[int, np.ndarray],
          measure: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per model and cluster, the sum of what ``measure`` gives for each point.

    ``measure`` takes the model's number, points, their clusters and their
    squared distances to all centres.  Clusters without points have zeros.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            rows = values.reshape(batch.num_rows, -1) if batch.num_rows else np.empty((0, 0))
            for low in range(0, len(rows), NEAREST_BLOCK_ROWS):
                x = rows[low:low + NEAREST_BLOCK_ROWS]
                for number, centres in models.items():
                    distances = _distances(x, centres)
                    cluster = distances.argmin(axis=1)  # ties go to the lowest index
                    found = measure(number, x, cluster, distances)
                    total = totals.setdefault(number, np.zeros((len(centres), found.shape[1])))
                    np.add.at(total, cluster, found)
        for number, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "model": pa.array([number] * len(total), pa.int32()),
                "cluster": pa.array(range(len(total)), pa.int32()),
                "sums": pa.array(list(total), pa.list_(pa.float64()))})

    merged = (points.mapInArrow(add_up, SUMS_SCHEMA).groupBy("model", "cluster")
              .agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect())
    result = {}
    for row in sorted(merged, key=lambda row: (row["model"], row["cluster"])):
        result.setdefault(row["model"], []).append(row["sums"].toArray())
    return {number: np.array(rows) for number, rows in result.items()}


def fit_side_by_side(points: DataFrame, starts: Sequence[Sequence[Sequence[float]]],
                     max_iter: int = 20) -> dict[int, np.ndarray]:
    """Final centres of Lloyd's k-means from each of ``starts``, by its position.

    ``points`` has one column, the features.  A model rests once an iteration
    leaves its centres unchanged; a centre without points stays where it was.
    """
    def count_and_place(number, x, cluster, distances):
        return np.column_stack([np.ones(len(x)), x])

    models = {number: np.array(start, float) for number, start in enumerate(starts)}
    moving = dict(models)
    for _ in range(max_iter):
        if not moving:
            break
        for number, sums in _sums(points, moving, count_and_place).items():
            n = sums[:, :1]
            centres = np.where(n > 0, sums[:, 1:] / np.maximum(n, 1), models[number])
            if np.array_equal(centres, models[number]):
                del moving[number]
            else:
                models[number] = moving[number] = centres
    return models


def separation(points: DataFrame, models: dict[int, np.ndarray]) -> dict[int, tuple[float, int, float]]:
    """Of each model: the cost, the clusters that have points, and the mean silhouette.

    The silhouette compares mean squared distances to the other points of the
    own cluster and to those of the nearest other one.  The mean squared
    distance to a cluster is that to its mean plus its members' mean squared
    distance to it, so no pairs of points are compared.
    """
    def offsets(number, x, cluster, distances):
        own = np.take_along_axis(distances, cluster[:, None], axis=1)
        return np.column_stack([np.ones(len(x)), own, x - models[number][cluster]])

    sums = _sums(points, models, offsets)
    shape = {}
    for number, total in sums.items():
        n = total[:, 0]
        offset = total[:, 2:] / np.maximum(n, 1)[:, None]
        spread = np.maximum(total[:, 1] - n * (offset ** 2).sum(axis=1), 0)  # around the members' own mean
        shape[number] = n, models[number] + offset, spread

    def silhouette(number, x, cluster, distances):
        n, means, spread = shape[number]
        to_mean = _distances(x, means)
        own = np.arange(len(x)), cluster
        near = (n[cluster] * to_mean[own] + spread[cluster]) / np.maximum(n[cluster] - 1, 1)
        others = np.where(n > 0, to_mean + spread / np.maximum(n, 1), np.inf)
        others[own] = np.inf
        far = others.min(axis=1)
        counts = (n[cluster] > 1) & np.isfinite(far) & (np.maximum(near, far) > 0)
        near, far = np.where(counts, near, 1.0), np.where(counts, far, 1.0)
        return ((far - near) / np.maximum(near, far))[:, None]

    scores = _sums(points, models, silhouette)
    return {number: (float(total[:, 1].sum()), int((total[:, 0] > 0).sum()),
                     float(scores[number].sum() / total[:, 0].sum())) for number, total in sums.items()}
