"""Product embeddings learned from co-views within sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.analytics.affinity import get_session_products
from shoptide.functions.shop import VIEW
from shoptide.operators.propagation import propagate_vectors
from shoptide.sources.workspace import work_scope


def embed_products(
    events: DataFrame,
    dimensions: int = 32,
    min_sessions: int = 5,
    iterations: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a unit-length embedding for each product viewed in at least ``min_sessions`` sessions.

    Embeddings are initialised randomly. Each iteration averages product vectors per session, then
    aggregates and normalises session vectors per product, so co-viewed products converge (as in
    Rychalska et al., "Cleora"). No pairs are generated, and no machine holds the whole model.
    """

    def init_component(axis: Column, product: Column) -> Column:
        return F.xxhash64(F.lit(seed), axis, product) / 2.0**63

    with work_scope() as keep:
        session_products = get_session_products(events, VIEW)
        vectors = propagate_vectors(
            session_products,
            [f"axis_{i}" for i in range(dimensions)],
            init_component,
            iterations,
        )
        embeddings = vectors.filter(F.col("groups") >= min_sessions)
        return keep(embeddings.toDF("product_id", "sessions", "embedding"))
