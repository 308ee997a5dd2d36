"""Supervised classifiers for anomalous APM samples and false-alarm tickets."""

from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import as_sorted_set, union_all
from watchloom.functions.numbers import round_for_comparison
from watchloom.functions.times import seconds_between
from watchloom.models.training import fit_in_parallel, with_deterministic_order
from watchloom.operators.alerts import in_business_hours
from watchloom.operators.cleaning import APM_MEASURES, with_catalog
from watchloom.session import materialize

# Number of hash buckets for ticket features. Every feature is hashed, however rare.
NUM_HASH_FEATURES = 1 << 15

_SCORE_BINS = 1000


class TunedModel(NamedTuple):
    model: PipelineModel
    settings: dict[str, float]


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class, or 0 if that class was absent from the training data."""
    scored = model.transform(df)
    probability = (
        F.get(vector_to_array("probability"), 1)
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(
        *df.columns, round_for_comparison(F.zeroifnull(probability)).alias(output_col)
    )


def _build_fallback_model() -> PipelineModel:
    """Build a model that always predicts 0.5, for use when there are no labels yet."""
    return PipelineModel(
        [SQLTransformer(statement="SELECT *, 0.5d AS prediction FROM __THIS__")]
    )


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> float:
    labelled = scored.select(
        F.col(score_col).alias("rawPrediction"),
        F.col(label_col).cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator().evaluate(labelled)


def find_best_threshold(scored: DataFrame, max_fpr: float) -> tuple[float, float]:
    """Return the threshold that maximizes Youden's J for ``is_anomaly``, along with that J.

    Only thresholds with a false positive rate of at most ``max_fpr`` qualify. Scores are aggregated into a histogram
    in Spark. Ties resolve to the middle threshold.
    """
    counts = np.zeros((2, _SCORE_BINS + 1))
    for label, score_bin, count in (
        scored.groupBy("is_anomaly", F.ceil(F.col("score") * _SCORE_BINS))
        .count()
        .collect()
    ):
        counts[int(label), score_bin] = count
    totals = counts.sum(axis=1, keepdims=True)
    fpr, tpr = (totals - counts.cumsum(axis=1)) / np.maximum(totals, 1)
    youden_j = np.where(fpr <= max_fpr, tpr - fpr, -1)
    best_bins = np.flatnonzero(youden_j == youden_j.max())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS), float(youden_j.max())


def train_anomaly_classifier(
    train: DataFrame,
    validation: DataFrame,
    depths: tuple[int, ...] = (5, 8),
    max_fpr: float = 0.04,
) -> TunedModel:
    """Train a random forest to predict ``is_anomaly`` from APM measures, tuning depth and threshold on ``validation``."""
    assembler = VectorAssembler(inputCols=list(APM_MEASURES), outputCol="features")
    examples = materialize(
        with_deterministic_order(train, "sample_id").selectExpr(
            *APM_MEASURES, "int(is_anomaly) AS label"
        )
    )
    if examples.isEmpty():
        return TunedModel(_build_fallback_model(), {"cutoff": 0.5})
    forests = (
        RandomForestClassifier(
            numTrees=30, maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=0
        )
        for depth in depths
    )
    models = fit_in_parallel(
        [(Pipeline(stages=[assembler, forest]), examples) for forest in forests]
    )
    trials = [
        find_best_threshold(with_probability(validation, model, "score"), max_fpr)
        for model in models
    ]
    best_index = max(range(len(models)), key=lambda index: trials[index][1])
    return TunedModel(
        models[best_index],
        {"max_depth": depths[best_index], "cutoff": trials[best_index][0]},
    )


def extract_ticket_features(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(incident_id, traits)``: the ticket features available before review, as ``name=value`` tokens."""

    def log2_duration_bucket(start_col: str, end_col: str) -> Column:
        return F.floor(F.log2(seconds_between(start_col, end_col)))

    symptoms = as_sorted_set(
        F.transform(
            "symptoms", lambda symptom: F.concat(F.lit("symptom="), F.lower(symptom))
        )
    )
    attributes = {
        "severity": F.col("severity"),
        "type": F.col("incident_type"),
        "environment": F.col("environment"),
        "part_of_day": F.expr("hour(detected_at) div 3"),
        "business_hours": in_business_hours(),
        "duration": log2_duration_bucket("started_at", "ended_at"),
        "detection_delay": log2_duration_bucket("started_at", "detected_at"),
        "symptom_count": F.size(symptoms),
    }
    tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in attributes.items()
        )
    )
    features = F.concat(tokens, symptoms).alias("traits")
    return with_catalog(tickets, catalog, "environment").select("incident_id", features)


def train_false_alarm_model(
    labelled: DataFrame, penalties: tuple[float, ...] = (0.01, 0.3), folds: int = 3
) -> TunedModel:
    """Train a logistic regression to predict the boolean ``label`` from :func:`extract_ticket_features`.

    The regularization penalty is chosen by cross-validation.
    """
    fold_expr = f"pmod(xxhash64(incident_id), {folds}) AS fold"
    labelled = with_deterministic_order(labelled, "incident_id")
    examples = materialize(
        labelled.selectExpr("traits", "double(label) AS target", fold_expr)
    )
    best_penalty = max(penalties)
    nonempty_folds = sorted(
        row["fold"] for row in examples.select("fold").distinct().collect()
    )
    if not nonempty_folds:
        return TunedModel(_build_fallback_model(), {})
    encoder = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )

    def build_pipeline(penalty: float) -> Pipeline:
        regression = LogisticRegression(
            labelCol="target", regParam=penalty, maxIter=20, standardization=False
        )
        return Pipeline(stages=[encoder, regression])

    if len(nonempty_folds) > 1:
        trials = [
            (penalty, F.col("fold") == fold)
            for penalty in penalties
            for fold in nonempty_folds
        ]
        models = fit_in_parallel(
            [
                (build_pipeline(penalty), examples.filter(~is_holdout))
                for penalty, is_holdout in trials
            ]
        )
        predictions = union_all(
            with_probability(examples.filter(is_holdout), model, "p").withColumn(
                "penalty", F.lit(penalty)
            )
            for (penalty, is_holdout), model in zip(trials, models)
        )
        losses = predictions.groupBy("penalty").agg(
            F.expr("avg(pow(p - target, 2)) AS loss")
        )
        best_penalty = losses.orderBy(round_for_comparison("loss"), "penalty").first()[
            "penalty"
        ]
    return TunedModel(
        build_pipeline(best_penalty).fit(examples), {"penalty": best_penalty}
    )
