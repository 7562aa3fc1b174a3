"""K-means clustering of standardized two-dimensional points.

Lloyd's algorithm runs on Spark over all points. Its centres are initialized on a coarse density
grid of bounded size, where restarts are cheap. With this initialization it converges in a few
iterations instead of dozens, avoids poor local optima, and produces the same clusters regardless
of partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import has_distinct_values
from shelfmargin.functions.numbers import clamp
from shelfmargin.scratch import materialize_with_metrics

Point = tuple[float, float]

# The grid has at most 61 x 61 cells, each 0.2 standard deviations wide.
_CELLS_PER_UNIT = 5
_MAX_CELL_INDEX = 30
_NUM_INIT_ATTEMPTS = 12
_MAX_ITERATIONS = 200


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Materialize ``df`` and scale columns to mean 0 and variance 1. Constant columns become 0."""

    def mean_and_stddev(name: str) -> Column:
        return F.struct(
            F.avg(name), F.when(has_distinct_values(name), F.stddev_pop(name))
        )

    df, metrics = materialize_with_metrics(
        df, **{name: mean_and_stddev(name) for name in columns}
    )
    for name, (mean, stddev) in metrics.items():
        df = df.withColumn(
            name, (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        )
    return df


def k_means(
    df: DataFrame, x: str, y: str, k: int, tolerance: float = 0.005
) -> DataFrame:
    """Cluster the rows and add ``cluster``, ``centre_x`` and ``centre_y`` columns.

    Clusters are numbered from 1 in the sort order of their centres. Each centre is the mean of its
    points, and at most a ``tolerance`` fraction of the points is closer to another centre. Fewer
    than ``k`` clusters are returned only when there are fewer than ``k`` distinct points.
    """
    points_df = df.select(F.col(x).alias("x"), F.col(y).alias("y"))
    assignment_centres, centres = _run_lloyd(
        points_df, _init_centres(points_df, k), k, tolerance
    )
    sorted_centres = sorted(centres)
    cluster_structs = [
        F.struct(
            F.lit(sorted_centres.index(centre) + 1).alias("cluster"),
            F.lit(centre[0]).alias("centre_x"),
            F.lit(centre[1]).alias("centre_y"),
        )
        for centre in centres
    ]
    assignment = F.array(cluster_structs)[
        _nearest_centre_index(F.col(x), F.col(y), assignment_centres)
    ]
    return df.withColumn("_result", assignment).select(*df.columns, "_result.*")


def _nearest_centre_index(x: Column, y: Column, centres: list[Point]) -> Column:
    squared_distances = F.array(
        [(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centres]
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def _run_lloyd(
    points_df: DataFrame, centres: list[Point], k: int, tolerance: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm and return the centres used for assignment and the cluster means."""
    x = F.col("x")
    y = F.col("y")
    point = F.struct("x", "y")
    prev_centres = None
    for _ in range(_MAX_ITERATIONS):
        assigned_df = points_df.withColumn(
            "group", _nearest_centre_index(x, y, centres)
        )
        clusters = assigned_df.groupBy("group").agg(
            F.count("*").alias("size"),
            F.count_if(
                F.col("group") != _nearest_centre_index(x, y, prev_centres or centres)
            ).alias("moved"),
            F.struct(F.avg(x), F.avg(y)).alias("mean"),
            F.min(point).alias("first"),
            F.max(point).alias("last"),
        )
        clusters = sorted(clusters.collect())
        if not clusters:
            return centres, centres
        reassigned_fraction = sum(row.moved for row in clusters) / sum(
            row.size for row in clusters
        )
        if prev_centres and reassigned_fraction <= tolerance:
            return prev_centres, centres

        prev_centres = [centres[row.group] for row in clusters]
        centres = [
            tuple(row.first if row.first == row.last else row.mean) for row in clusters
        ]
        splittable_indices = [
            index for index, row in enumerate(clusters) if row.first != row.last
        ]
        if len(clusters) < k and splittable_indices:
            index = max(splittable_indices, key=lambda i: clusters[i].size)
            centres[index : index + 1] = [
                tuple(clusters[index].first),
                tuple(clusters[index].last),
            ]
            prev_centres = None
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _init_centres(points_df: DataFrame, k: int) -> list[Point]:
    def cell_index(name: str) -> Column:
        index = F.rint(F.col(name) * _CELLS_PER_UNIT)
        return clamp(index, -_MAX_CELL_INDEX, _MAX_CELL_INDEX).alias(f"cell_{name}")

    grid_rows = (
        points_df.groupBy(cell_index("x"), cell_index("y"))
        .agg(F.avg("x"), F.avg("y"), F.count("*"))
        .collect()
    )
    if not grid_rows:
        return [(0.0, 0.0)]
    grid = np.array(sorted(grid_rows))
    cell_means, weights = grid[:, 2:4], grid[:, 4]
    rng = np.random.default_rng(0)
    attempts = [
        _cluster_grid(cell_means, weights, min(k, len(cell_means)), rng)
        for _ in range(_NUM_INIT_ATTEMPTS)
    ]
    _, centres = min(attempts, key=lambda attempt: attempt[0])
    return sorted(map(tuple, centres.tolist()))


def _cluster_grid(
    cell_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ seeding and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres[None]) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        for label in np.unique(labels):
            mask = labels == label
            centres[label] = np.average(cell_means[mask], axis=0, weights=weights[mask])
    return float(weights @ squared_distances(centres).min(axis=1)), centres
