"""Short-term retention prediction for existing users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.shop import PURCHASE, is_type
from shoptide.functions.times import (
    DAY,
    TimestampLike,
    timestamp_literal,
    seconds_between,
)
from shoptide.models.classifier import fit_probability_expr
from shoptide.sources.workspace import materialize


def score_users(
    events: DataFrame,
    cutoff: TimestampLike,
    horizon_days: int = 7,
    training_periods: int = 2,
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within the horizon.

    Training examples are built as of earlier cutoffs, spaced ``horizon_days`` apart, whose labels
    are known by ``cutoff``. ``returned`` is the actual outcome, for evaluation.
    """
    day_offset = F.floor(
        seconds_between(timestamp_literal(cutoff), "event_ts") / DAY.total_seconds()
    ).alias("day")
    periods_back = F.col("periods_back")
    age_days = -(F.col("day") + periods_back * horizon_days)

    def mask_future(value: Column) -> Column:
        return F.when(age_days > 0, value)

    features = {
        "idle_days": F.least(F.min(mask_future(age_days)), F.lit(4 * horizon_days)),
        "log_idle_days": F.log(F.min(mask_future(age_days))),
        "log_known_days": F.log(F.max(mask_future(age_days))),
        "log_active_days": F.log(F.count(mask_future(age_days))),
        "recent_activity": F.log1p(
            F.sum(mask_future(F.pow(0.5, age_days / horizon_days)))
        ),
        "log_events": F.log(F.sum(mask_future(F.col("events")))),
        "log_purchases": F.log1p(F.sum(mask_future(F.col("purchases")))),
    }
    examples = materialize(
        events.dropna(subset=["user_id"])
        .filter(day_offset < horizon_days)
        .groupBy("user_id", day_offset)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_type(PURCHASE)).alias("purchases"),
        )
        .withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), F.lit(training_periods)))
        )
        .groupBy("user_id", periods_back)
        .agg(
            F.max(age_days.between(1 - horizon_days, 0)).alias("returned"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .dropna(subset=["log_idle_days"])
    )
    score = fit_probability_expr(
        examples.filter(periods_back > 0), list(features), "returned"
    )
    return examples.filter(periods_back == 0).select(
        "user_id", "returned", score.alias("score")
    )
