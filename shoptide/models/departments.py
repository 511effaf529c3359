"""Product department prediction from shared sessions, brands and price bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.shop import department, last_non_null, valid_price
from shoptide.operators.joins import lookup_join
from shoptide.session import bounded_tasks
from shoptide.sources.workspace import materialize, work_scope


def predict_departments(events: DataFrame) -> DataFrame:
    """Return each product's ``known_department``, if any, and its ``predicted_department``.

    The prediction is a weighted vote of the other labelled products that share a session, brand or
    price band. A product's own label is excluded from the counts (leave-one-out), so label leakage
    does not inflate accuracy on labelled products.
    """
    product_events = events.dropna(subset=["product_id"])
    with bounded_tasks(
        events.sparkSession, product_events.count()
    ), work_scope() as keep:
        return keep(_with_predictions(product_events))


def _with_predictions(product_events: DataFrame) -> DataFrame:
    label = last_non_null(F.when(F.col("category_code") != "", department())).alias(
        "known_department"
    )
    products = materialize(product_events.groupBy("product_id").agg(label))
    features = (
        product_events.select("product_id", F.inline(_weighted_features()))
        .dropna()
        .distinct()
    )
    features_with_labels = materialize(lookup_join(features, products, ["product_id"]))

    label_counts = materialize(
        features_with_labels.dropna()
        .groupBy("clue", F.col("known_department").alias("department"))
        .count()
        .withColumn("labelled", F.sum("count").over(Window.partitionBy("clue")))
    )
    known_department = F.col("known_department")
    leave_one_out_count = F.col("count") - known_department.eqNullSafe(
        F.col("department")
    ).cast("int")
    leave_one_out_total = F.col("labelled") - known_department.isNotNull().cast("int")
    # Round so that floating-point summation order cannot affect tie-breaking.
    votes = F.round(
        F.sum(F.col("weight") * leave_one_out_count / (leave_one_out_total + 1)), 9
    )
    predictions = (
        lookup_join(features_with_labels, label_counts, ["clue"])
        .filter(leave_one_out_count > 0)
        .groupBy("product_id", "department")
        .agg(votes.alias("votes"))
        .groupBy("product_id")
        .agg(
            F.max(F.struct("votes", "department"))["department"].alias(
                "predicted_department"
            )
        )
    )
    predicted_department = F.coalesce(
        "predicted_department", _leave_one_out_mode(products)
    )
    joined = products.join(predictions, "product_id", "left")
    return joined.withColumn("predicted_department", predicted_department)


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return the most common department, excluding each product's own label.

    This is the fallback for products that share no feature with another labelled product. Only the
    top two departments are needed, since excluding one label can only promote the runner-up.
    """
    department_counts = products.dropna().groupBy("known_department").count()
    top_departments = department_counts.orderBy(
        F.desc("count"), F.desc("known_department")
    ).take(2)
    known_department = F.col("known_department")

    def build_vote(name: str, count: int) -> Column:
        votes = count - known_department.eqNullSafe(name).cast("int")
        return F.when(
            votes > 0, F.struct(votes.alias("votes"), F.lit(name).alias("department"))
        )

    if not top_departments:
        return F.lit(None)
    return F.array_max(F.array(*(build_vote(*row) for row in top_departments)))[
        "department"
    ]


def _weighted_features() -> Column:
    """Return an array of an event's hashed product features and their vote weights."""

    def build_feature(name: str, value: Column, weight: float) -> Column:
        feature_hash = F.when(value.isNotNull(), F.xxhash64(F.lit(name), value))
        return F.struct(feature_hash.alias("clue"), F.lit(weight).alias("weight"))

    return F.array(
        build_feature("session", F.col("user_session"), 1.0),
        build_feature("brand", F.col("brand"), 2.0),
        build_feature("price band", F.floor(F.log2(valid_price() + 1)), 0.5),
    )
