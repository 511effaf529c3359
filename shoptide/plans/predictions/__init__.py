"""Models trained on the event history. Those with a cutoff are scored on the following week."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.times import TimestampLike
from shoptide.models.departments import predict_departments
from shoptide.models.embeddings import embed_products
from shoptide.models.forecast import forecast_traffic
from shoptide.models.propensity import score_sessions
from shoptide.models.recommender import recommend_products
from shoptide.models.returning import score_users
from shoptide.models.segments import segment_users
from shoptide.plans.inputs import read_valid_history

CUTOFF = "2024-03-25"


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = CUTOFF
) -> DataFrame:
    """Predict each new session's purchase probability as of its first event."""
    return score_sessions(read_valid_history(spark, data_dir), cutoff)


def user_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = CUTOFF
) -> DataFrame:
    """Predict the probability that each known user returns within a week."""
    return score_users(read_valid_history(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = CUTOFF
) -> DataFrame:
    """Recommend ten previously unseen products to each user."""
    return recommend_products(read_valid_history(spark, data_dir), cutoff)


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = CUTOFF
) -> DataFrame:
    """Forecast a week of hourly views, carts and purchases from the previous four weeks."""
    return forecast_traffic(read_valid_history(spark, data_dir), cutoff)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, cart, purchase and repeat-visit activity."""
    return segment_users(read_valid_history(spark, data_dir))


def missing_department_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's department from its brand, price and sessions."""
    return predict_departments(read_valid_history(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embeddings that place products viewed in similar sessions close together."""
    return embed_products(read_valid_history(spark, data_dir))
