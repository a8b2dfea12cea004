"""Segment price series by pricing style, such as stable, frequently promoted or repriced daily.

Spark computes two features per series and bins the series on a fixed grid. K-means then runs on the
grid cells, of which there are at most ``GRID_STEPS + 1`` squared. This makes it cheap to restart many
times to avoid poor local minima, without another pass over the data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    hypot,
    struct,
    try_divide,
)

from shelfledger.functions.money import is_marked_down
from shelfledger.operators.closes import with_median_close, with_previous_close
from shelfledger.schemas import SERIES_KEYS
from shelfledger.sources.scratch import materialize

GRID_STEPS = 128
N_RESTARTS = 20
MAX_ITERATIONS = 100

_FEATURES = ["change_rate", "low_share"]


@dataclass(frozen=True)
class Segmentation:
    """The features and assigned ``segment`` of each series, and the centroid and size of each segment."""

    series: DataFrame
    segments: DataFrame


def segment_by_style(
    closes: DataFrame, n_segments: int = 4, min_closes: int = 30
) -> Segmentation:
    """Cluster series by how often their closing price changes and how often it is 10% below their median.

    Segments are numbered by ascending centroid change rate, so segment 0 is the most stable.
    """
    n_changes = count_if(col("price") != col("old_price"))
    n_marked_down = count_if(is_marked_down(col("pence"), col("median_pence")))
    features = materialize(
        with_median_close(with_previous_close(closes))
        .groupBy(*SERIES_KEYS)
        .agg(
            try_divide(n_changes, count("*") - 1).alias("change_rate"),
            (n_marked_down / count("*")).alias("low_share"),
            count("*").alias("n_closes"),
        )
        .filter(col("n_closes") >= min_closes)
        .drop("n_closes")
    )
    cells = _aggregate_grid_cells(features)
    centroids = (
        _k_means(cells[:, :2], cells[:, 2], n_segments) if len(cells) else [[0.0, 0.0]]
    )
    distances = array(
        *[hypot(col("change_rate") - x, col("low_share") - y) for x, y in centroids]
    )
    series = features.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
    centroid_cols = [avg(name).alias(name) for name in _FEATURES]
    return Segmentation(
        series,
        series.groupBy("segment").agg(*centroid_cols, count("*").alias("n_series")),
    )


def _aggregate_grid_cells(features: DataFrame) -> np.ndarray:
    """Return the feature means and series count of each non-empty cell. The grid is scaled to the data range."""
    span = (
        features.agg(
            greatest(*[F.max(name) - F.min(name) for name in _FEATURES])
        ).first()[0]
        or 1.0
    )
    cell = struct(*[floor(col(name) / span * GRID_STEPS) for name in _FEATURES]).alias(
        "cell"
    )
    cells = features.groupBy(cell).agg(
        *[F.round(avg(name), 12) for name in _FEATURES], count("*")
    )
    return np.array(sorted(cells.drop("cell").collect()), dtype=float)


def _k_means(points: np.ndarray, weights: np.ndarray, k: int) -> list[list[float]]:
    """Run weighted k-means++ with seeded restarts and return the sorted centroids of the lowest-inertia run."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while (
            len(centroids) < k
            and (costs := weights * squared_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            prev_centroids = centroids
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    best = min(
        (fit_once() for _ in range(N_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return sorted(best.tolist())
