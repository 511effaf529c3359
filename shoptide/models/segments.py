"""User segmentation by views, cart additions, purchases and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.shop import FUNNEL_TYPES, type_counts
from shoptide.functions.times import utc_date
from shoptide.sources.workspace import materialize

_ACTIVITY_FEATURES = ("views", "carts", "purchases", "active_days")


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's activity counts from the valid events and their k-means ``segment``.

    Counts are log-transformed for clustering. Most users share a few count combinations, so the
    model is fitted on the distinct points, weighted by frequency.
    """
    active_days = F.count_distinct(utc_date("event_ts")).alias("active_days")
    users = materialize(
        events.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(*type_counts(*FUNNEL_TYPES), active_days)
    )
    feature_vector = array_to_vector(F.array(*map(F.log1p, _ACTIVITY_FEATURES))).alias(
        "features"
    )
    weighted_points = materialize(users.groupBy(*_ACTIVITY_FEATURES).count())
    if weighted_points.isEmpty():
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", tol=0.01, seed=seed
    )
    model = kmeans.fit(weighted_points.select(feature_vector, "count"))
    return model.transform(users.select("*", feature_vector)).drop("features")
