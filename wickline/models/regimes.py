"""Market regime detection using k-means on each candle's price change and relative volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import clip
from wickline.models.horizons import MAX_RETURN_PCT
from wickline.session import cached
from wickline.storage.workspace import materialize

AXES = ("move_pct", "volatility_pct")

# The clipped feature space has about 20,000 cells of this size, regardless of the candle count.
_GRID_CELL_SIZE = 0.05
# K-means has converged once every centroid is within this tolerance of its cluster mean.
_CONVERGENCE_TOLERANCE = 0.005

Centre = tuple[float, float]


def _grid_centres(points: DataFrame, n_clusters: int, seed: int) -> list[Centre]:
    """Compute initial centroids from a weighted grid to avoid a full scan per k-means iteration."""
    cells = points.groupBy(
        *[F.floor(F.col(axis) / _GRID_CELL_SIZE) for axis in AXES]
    ).agg(F.count("*").alias("weight"), *[F.avg(axis).alias(axis) for axis in AXES])
    sorted_cells = (
        cells.select("weight", *AXES).repartition(1).sortWithinPartitions(*AXES)
    )
    assembler = VectorAssembler(inputCols=list(AXES), outputCol="features")
    with cached(assembler.transform(sorted_cells)) as grid:
        first_cells = grid.select(*AXES).take(n_clusters + 1)
        if len(first_cells) <= n_clusters:
            return [tuple(cell) for cell in first_cells]
        kmeans = KMeans(
            k=n_clusters,
            weightCol="weight",
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE / 2,
            maxIter=200,
        )
        return [
            tuple(centroid.tolist()) for centroid in kmeans.fit(grid).clusterCenters()
        ]


def _with_nearest_centre(points: DataFrame, centroids: list[Centre]) -> DataFrame:
    def squared_distance(centroid: Centre) -> Column:
        dx, dy = (F.col(axis) - value for axis, value in zip(AXES, centroid))
        return dx * dx + dy * dy

    distances_df = points.withColumn(
        "distances", F.array(*map(squared_distance, centroids))
    )
    min_dist = F.array_min("distances")
    regime = (F.array_position("distances", min_dist) - 1).cast("int")
    return distances_df.select(
        *points.columns, regime.alias("regime"), min_dist.alias("distance")
    )


def _settle(
    points: DataFrame, centroids: list[Centre], n_clusters: int
) -> list[Centre]:
    """Refine the centroids by running k-means on all points until convergence.

    A missing or empty cluster is reseeded at the point farthest from its assigned centroid. Both
    reseeding and updating centroids reduce the sum of squared distances, so the loop terminates.
    """
    while True:
        centroids = sorted(centroids)
        assigned_df = _with_nearest_centre(points, centroids)
        regimes = (
            assigned_df.groupBy("regime")
            .agg(
                F.array(*[F.avg(axis) for axis in AXES]).alias("mean"),
                F.greatest(*[F.max(axis) - F.min(axis) for axis in AXES]).alias(
                    "extent"
                ),
                F.max("distance").alias("farthest"),
            )
            .collect()
        )
        splittable_regimes = [
            row.regime for row in regimes if row.extent > 0 and row.farthest > 0
        ]
        shifts = [
            abs(a - b)
            for row in regimes
            for a, b in zip(row.mean, centroids[row.regime])
        ]
        if len(regimes) < n_clusters and splittable_regimes:
            candidates = assigned_df.filter(F.col("regime").isin(splittable_regimes))
            _, *farthest_point = candidates.agg(
                F.max(F.struct("distance", *AXES))
            ).first()[0]
            centroids = [
                *(centroids[row.regime] for row in regimes),
                tuple(farthest_point),
            ]
        elif len(regimes) < len(centroids) or max(shifts) > _CONVERGENCE_TOLERANCE:
            centroids = [tuple(row.mean) for row in regimes]
        else:
            return centroids


def assign_regimes(
    features: DataFrame, n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a regime to each candle with ``ma_5 > 0``, numbered by ascending price change."""
    points = materialize(
        features.filter(F.col("ma_5") > 0).select(
            "seq",
            "symbol",
            clip(F.col("price_change_pct"), MAX_RETURN_PCT).alias("move_pct"),
            clip(100 * F.col("volatility") / F.col("ma_5"), MAX_RETURN_PCT).alias(
                "volatility_pct"
            ),
        )
    )
    centroids = _grid_centres(points, n_clusters, seed)
    centroids = _settle(points, centroids, n_clusters) if centroids else [(0.0, 0.0)]
    moves, volatilities = (F.lit(list(values)) for values in zip(*centroids))
    return _with_nearest_centre(points, centroids).select(
        *points.columns,
        "regime",
        F.get(moves, "regime").alias("centre_move"),
        F.get(volatilities, "regime").alias("centre_volatility"),
    )
