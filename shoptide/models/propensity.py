"""Purchase propensity scoring as of a session's first event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.shop import (
    CART,
    EVENT_ORDER,
    PURCHASE,
    department,
    is_type,
    valid_price,
)
from shoptide.functions.times import TimestampLike, timestamp_literal
from shoptide.models.classifier import fit_probability_expr
from shoptide.operators.joins import lookup_join
from shoptide.sources.workspace import materialize

# Per first-event feature, the session count at which observed and overall rates get equal weight.
_SMOOTHING_COUNTS = {"user_id": 10, "product_id": 30, "department": 60}
_OUTCOMES = ("bought", "carted")


def score_sessions(events: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Train on the valid events before ``cutoff`` and score sessions starting at or after it.

    Features are the first event's price and type, and the outcome rates of earlier sessions with
    the same user, product or department. ``purchased`` is the actual outcome, for evaluation.
    """
    sessions = _build_labelled_sessions(events, timestamp_literal(cutoff))
    is_training = F.col("in_training")
    overall_rates = (
        sessions.filter(is_training)
        .agg(*(F.avg(name).alias(name) for name in _OUTCOMES))
        .first()
    )

    features = {
        "log_price": F.zeroifnull(F.log1p("price")),
        "no_price": F.col("price").isNull().cast("int"),
        "opens_with_cart": is_type(CART).cast("int"),
        "opens_with_purchase": is_type(PURCHASE).cast("int"),
    }
    enriched = sessions
    for feature in _SMOOTHING_COUNTS:
        enriched = lookup_join(
            enriched,
            _count_outcomes_by_feature(sessions.filter(is_training), feature),
            [feature],
            "left",
        )
        for outcome in _OUTCOMES:
            features[f"{feature}_{outcome}"] = _smoothed_uplift(
                feature, outcome, overall_rates[outcome] or 0.0
            )
    examples = materialize(
        enriched.withColumns(features).select(
            "user_session",
            "purchased",
            is_training,
            (F.col("bought") > 0).alias("label"),
            *features,
        )
    )
    score = fit_probability_expr(examples.filter(is_training), list(features), "label")
    return examples.filter(~is_training).select(
        "user_session", "purchased", score.alias("score")
    )


def _build_labelled_sessions(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return each session's first event and its outcome labels as of ``cutoff``."""
    before_cutoff = F.col("event_ts") < cutoff
    feature_cols = ("user_id", "product_id", department().alias("department"))
    event_struct = F.struct(
        *EVENT_ORDER, "event_type", valid_price().alias("price"), *feature_cols
    )
    return materialize(
        events.dropna(subset=["user_session"])
        .groupBy("user_session")
        .agg(
            F.min(event_struct).alias("opening"),
            F.max(before_cutoff).alias("in_training"),
            F.max(is_type(PURCHASE)).alias("purchased"),
            F.max(before_cutoff & is_type(PURCHASE)).cast("int").alias("bought"),
            F.max(before_cutoff & is_type(CART)).cast("int").alias("carted"),
        )
        .select("user_session", "in_training", "purchased", *_OUTCOMES, "opening.*")
    )


def _count_outcomes_by_feature(train_df: DataFrame, feature: str) -> DataFrame:
    """Count training sessions per value of ``feature``, in total and for each outcome."""
    totals = (F.sum(name).alias(name) for name in _OUTCOMES)
    stats = F.struct(F.count("*").alias("sessions"), *totals).alias(f"{feature}_record")
    return materialize(train_df.dropna(subset=[feature]).groupBy(feature).agg(stats))


def _smoothed_uplift(feature: str, outcome: str, overall_rate: float) -> Column:
    """Return the leave-one-out uplift over ``overall_rate``, shrunk towards 0 for small samples."""
    stats = F.col(f"{feature}_record")
    other_sessions = stats["sessions"] - F.col("in_training").cast("int")
    excess_positives = stats[outcome] - F.col(outcome) - other_sessions * overall_rate
    return F.zeroifnull(
        excess_positives / (other_sessions + _SMOOTHING_COUNTS[feature])
    )
