"""Cluster daily price profiles so that load shifting can be planned per type of day."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.numeric import array_mean, array_sum
from gridledger.functions.times import HOURS_OF_DAY
from gridledger.models.current import build_daily_price_curves
from gridledger.models.views import Views
from gridledger.sinks.scratch import materialize
from gridledger.sinks.store import Store

CLUSTERS = 6
DAY_KEY = ("bidding_zone", "utc_day")
SHAPES_PER_PARTITION = 50_000


def daily_shapes(curves: DataFrame) -> DataFrame:
    """Standardize each day's prices to z-scores, skipping incomplete and constant-price days."""
    valid_curves = curves.filter(
        F.col("is_complete") & (F.array_min("prices") < F.array_max("prices"))
    )
    # Unrolled by hour, because inside a lambda Spark would recompute the mean for each element.
    centred = F.array(*(F.col("prices")[hour] - F.col("mean") for hour in HOURS_OF_DAY))
    shape = F.array(
        *(F.col("centred")[hour] / F.col("spread") for hour in HOURS_OF_DAY)
    )
    return (
        valid_curves.withColumn("mean", array_mean("prices"))
        .withColumn("centred", centred)
        .withColumn(
            "spread", F.sqrt(array_mean(F.transform("centred", lambda x: x * x)))
        )
        .select(*DAY_KEY, shape.alias("shape"))
    )


def assign_clusters(shapes: DataFrame, clusters: int) -> DataFrame:
    """Fit k-means and add a `cluster_id` to each shape.

    Random initialization depends on partitioning and row order. Both are derived from the data
    alone, so the result is reproducible regardless of Spark cluster size or input file order.
    """
    n_partitions = math.ceil(shapes.count() / SHAPES_PER_PARTITION)
    if not n_partitions:
        return shapes.withColumn("cluster_id", F.lit(0))
    points = shapes.withColumn("features", array_to_vector("shape"))
    partitioned = points.repartition(n_partitions, *DAY_KEY).sortWithinPartitions(
        *DAY_KEY
    )
    # The default solver fails if there are fewer distinct shapes than clusters.
    kmeans = KMeans(
        k=clusters,
        seed=0,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    )
    return kmeans.fit(partitioned).transform(points).drop("features")


def price_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Cluster daily price shapes across all bidding zones and publish the centroids."""
    shapes = materialize(
        daily_shapes(build_daily_price_curves(Views(spark, data_dir).hourly_prices()))
    )
    assigned = assign_clusters(shapes, clusters)
    centroids = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("day_count"),
        F.array(*(F.avg(F.col("shape")[hour]) for hour in HOURS_OF_DAY)).alias(
            "mean_shape"
        ),
    )
    centroids = Store(spark, out_dir).publish("models", "price_shapes", centroids)
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    return assigned.join(centroids, "cluster_id").select(
        *DAY_KEY, "cluster_id", array_sum(squared_diffs).alias("squared_distance")
    )
