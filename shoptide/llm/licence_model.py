"""A logistic regression on word n-grams that predicts the licence family of a paragraph."""

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.columns import evaluate_once
from shoptide.llm.licence_templates import FAMILIES, HARD_NEGATIVES, UNKNOWN
from shoptide.sources.workspace import materialize, work_scope

CLASSES = (UNKNOWN, *FAMILIES)

MAX_LABELLED = 20_000

# Maximum n-gram vocabulary size, which bounds the size of the broadcast weights.
MAX_FEATURES = 2**16

# Data augmentation: each built-in example has several variants with one in N words dropped.
_VARIANTS = 10
_DROP_ONE_IN = 10
_HOLD_OUT_ONE_IN = 5

_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]

# Smooth the holdout labels so that an error-free holdout does not make the model overconfident.
_LABEL_SMOOTHING = 0.01


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier. ``weights`` has one array per ``gram``, in ``CLASSES`` order."""

    weights: DataFrame
    intercepts: list[float]
    temperature: float = 1.0
    least_probability: float = 0.5

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family`` and its ``probability`` to rows that have a unique ``key`` and ``grams``.

        The family is unknown unless the top family's probability exceeds ``least_probability``.
        """
        family_probs = F.slice("probabilities", 2, len(FAMILIES))
        max_prob = F.array_max(family_probs)
        top_family = F.element_at(
            F.lit(list(FAMILIES)), F.array_position(family_probs, max_prob).cast("int")
        )
        is_confident = max_prob > self.least_probability
        prediction_cols = {
            "family": F.when(is_confident, top_family).otherwise(UNKNOWN),
            "probability": F.when(is_confident, max_prob).otherwise(
                F.col("probabilities")[0]
            ),
        }
        probabilities = evaluate_once(
            _softmax(F.col("logits"), F.lit(self.temperature))
        )
        scored = self.with_logits(paragraphs).withColumn("probabilities", probabilities)
        return scored.withColumns(prediction_cols).drop("logits", "probabilities")

    def with_logits(self, paragraphs: DataFrame) -> DataFrame:
        ngrams = paragraphs.select("key", F.explode_outer("grams").alias("gram"))
        logits = (
            intercept + F.zeroifnull(F.sum(F.col("weights")[class_index]))
            for class_index, intercept in enumerate(self.intercepts)
        )
        weighted = ngrams.join(F.broadcast(self.weights), "gram", "left")
        return paragraphs.join(
            weighted.groupBy("key").agg(F.array(*logits).alias("logits")), "key"
        )


def train_licence_model(
    spark: SparkSession,
    labelled: DataFrame | None = None,
    max_labelled: int = MAX_LABELLED,
    max_false_positive_rate: float = 0.02,
) -> LicenceModel:
    """Train on the built-in notices and up to ``max_labelled`` rows of ``labelled``.

    Rows without a ``paragraph`` or a ``family`` in ``CLASSES`` are ignored. Probabilities are
    calibrated by temperature scaling on a 20% holdout. The decision threshold is then set so that
    at most ``max_false_positive_rate`` of the holdout's unknown paragraphs are assigned a family.
    """
    with work_scope() as keep_result:
        examples = materialize(_build_training_examples(spark, labelled, max_labelled))
        weights, intercepts = _fit(examples.filter(~F.col("held_out")))
        model = LicenceModel(keep_result(weights), intercepts)
        holdout = materialize(model.with_logits(examples.filter("held_out")))
        return _calibrate(model, holdout, max_false_positive_rate)


def with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Tokenize ``paragraph`` into ``words`` and add distinct unigrams and bigrams as ``grams``."""
    normalized = F.replace(F.lower("paragraph"), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    ngrams = F.array_union("words", bigrams(F.col("words")))
    return paragraphs.withColumn("words", evaluate_once(words)).withColumn(
        "grams", ngrams
    )


def bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    pairs = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_distinct(F.array_compact(pairs))


def templates(spark: SparkSession) -> DataFrame:
    """Return every built-in notice as a ``paragraph`` with its ``family``."""
    notices = [
        (name, text) for name, family in FAMILIES.items() for text in family.templates
    ]
    return _literal_table(spark, notices, family="string", paragraph="string")


def _literal_table(
    spark: SparkSession, records: list[tuple], **types: str
) -> DataFrame:
    """Embed the records in the query plan as a literal, so reading them starts no Python worker."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    records_json = json.dumps(
        [dict(zip(types, record, strict=True)) for record in records]
    )
    rows = F.inline(F.from_json(F.lit(records_json), f"array<struct<{fields}>>"))
    return spark.range(1, numPartitions=1).select(rows)


def _build_training_examples(
    spark: SparkSession, labelled: DataFrame | None, max_labelled: int
) -> DataFrame:
    def sample_one_in(n: int, *hash_cols: Column | str) -> Column:
        return F.pmod(F.xxhash64(*hash_cols), F.lit(n)) == 0

    def should_keep_word(_: Column, index: Column) -> Column:
        return (F.col("variant") == 0) | ~sample_one_in(
            _DROP_ONE_IN, "paragraph", "variant", index
        )

    hard_negatives = [(UNKNOWN, text) for text in HARD_NEGATIVES]
    # Hold out all variants of a hard negative together, as negatives at inference are all unseen.
    held_out = F.when(
        F.col("family") == UNKNOWN, sample_one_in(_HOLD_OUT_ONE_IN, "paragraph")
    )
    examples = (
        templates(spark)
        .union(
            _literal_table(spark, hard_negatives, family="string", paragraph="string")
        )
        .withColumn("variant", F.explode(F.lit(list(range(_VARIANTS)))))
        .select(
            "family",
            F.array_join(
                F.filter(F.split("paragraph", " "), should_keep_word), " "
            ).alias("paragraph"),
            held_out.otherwise(F.col("variant") % _HOLD_OUT_ONE_IN == 1).alias(
                "held_out"
            ),
        )
    )
    # Drop variants that lost their licence name, as they would train the model to guess.
    examples = with_ngrams(examples).filter(
        (F.col("family") == UNKNOWN) | matches_family_pattern()
    )
    if labelled is not None:
        valid_labelled = labelled.select("family", "paragraph").dropna().distinct()
        valid_labelled = valid_labelled.filter(F.col("family").isin(*CLASSES))
        sample = valid_labelled.orderBy(F.xxhash64("paragraph", "family")).limit(
            max_labelled
        )
        sample = sample.withColumn(
            "held_out", sample_one_in(_HOLD_OUT_ONE_IN, "paragraph")
        )
        examples = examples.union(with_ngrams(sample))
    label = (F.array_position(F.lit(list(CLASSES)), F.col("family")) - 1).alias("label")
    return examples.select(
        F.monotonically_increasing_id().alias("key"), label, "grams", "held_out"
    )


def matches_family_pattern() -> Column:
    """Check whether a row's ``words`` contain the name or key phrase of its ``family``."""
    text = F.array_join("words", " ")
    checks = (
        F.when(F.col("family") == name, text.rlike(f.mark))
        for name, f in FAMILIES.items()
    )
    return F.coalesce(*checks, F.lit(False))


def _fit(examples: DataFrame) -> tuple[DataFrame, list[float]]:
    counts = examples.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    top_ngrams = counts.orderBy(F.desc("count"), "gram").limit(MAX_FEATURES)
    vocab = [row["gram"] for row in top_ngrams.collect()]
    vectors = CountVectorizerModel.from_vocabulary(
        vocab, "grams", "features"
    ).transform(examples)
    regression = LogisticRegression(maxIter=30, regParam=1e-4, standardization=False)
    model = regression.fit(vectors.coalesce(1))
    weights = list(
        zip(vocab, model.coefficientMatrix.toArray().T.round(4).tolist(), strict=True)
    )
    table = _literal_table(
        examples.sparkSession, weights, gram="string", weights="array<double>"
    )
    return table, model.interceptVector.round(4).tolist()


def _calibrate(
    model: LicenceModel, holdout: DataFrame, max_false_positive_rate: float
) -> LicenceModel:
    grid = holdout.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    grid = grid.withColumn("chances", _softmax(F.col("logits"), F.col("temperature")))
    false_positive_score = F.when(
        F.col("label") == 0, F.array_max(F.slice("chances", 2, len(FAMILIES)))
    )
    log_probs = F.transform("chances", lambda prob: F.log(prob + 1e-300))
    mean_log_prob = F.aggregate(
        log_probs, F.lit(0.0), lambda acc, x: acc + x / len(CLASSES)
    )
    log_likelihood = (1 - _LABEL_SMOOTHING) * log_probs[
        F.col("label")
    ] + _LABEL_SMOOTHING * mean_log_prob
    metrics = grid.groupBy("temperature").agg(
        F.sum(log_likelihood).alias("likelihood"),
        F.percentile(false_positive_score, 1 - max_false_positive_rate).alias("least"),
    )
    best = metrics.orderBy(F.desc("likelihood"), "temperature").first()
    threshold = max(best["least"], model.least_probability)
    return replace(model, temperature=best["temperature"], least_probability=threshold)


def _softmax(logits: Column, temperature: Column) -> Column:
    exp_logits = F.transform(
        logits, lambda logit: F.exp((logit - F.array_max(logits)) / temperature)
    )
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )
