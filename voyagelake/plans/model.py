"""The delay classifier: training, scoring and held-out evaluation.

A seeded gradient-boosted tree pipeline (MLlib) over the four voyage
features. Training and scoring are distributed MLlib jobs; nothing is
collected except the model itself and two counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelake.schemas import FEATURE_COLUMNS

LABEL = "is_delayed"
SEED = 42

# Share of voyage ids held out when measuring the model, in percent.
HOLDOUT_PERCENT = 20


class TrainingResult(NamedTuple):
    model: PipelineModel
    training_rows: int
    delayed_rows: int


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


FIT_PARTITIONS = 64


def pipeline(estimator=None) -> Pipeline:
    """Feature assembly plus the estimator (seeded gradient-boosted trees by default)."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
    est = estimator or GBTClassifier(
        featuresCol="features", labelCol=LABEL, seed=SEED, maxIter=20, maxDepth=4
    )
    return Pipeline(stages=[assembler, est])


def train(training: DataFrame, estimator=None) -> TrainingResult:
    """Fit on rows whose four features are all present; refuse single-class input."""
    rows = _complete(training).select(*FEATURE_COLUMNS, F.col(LABEL).cast("double").alias(LABEL))
    # Equal rows in equal places give an equal model, however the input was dealt out.
    rows = rows.repartition(FIT_PARTITIONS, *rows.columns).sortWithinPartitions(*rows.columns)
    # The fit makes many passes over its input: compute the features once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(rows, estimator)
    finally:
        rows.unpersist()


def _fit(rows: DataFrame, estimator) -> TrainingResult:
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) == 0).alias("neg"),
    ).first()
    if counts["pos"] == 0 or counts["neg"] == 0:
        raise ValueError(
            f"training data holds a single class ({counts['pos']} delayed, {counts['neg']} not delayed)"
        )
    model = pipeline(estimator).fit(rows)
    return TrainingResult(model, int(counts["n"]), int(counts["pos"]))


def save(model: PipelineModel, path: str) -> None:
    """Store the model under ``path``, replacing the previous one."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted class and class probabilities for every feature row.

    ``probability`` maps '0' and '1' to probabilities summing to 1;
    ``predicted_is_delayed`` is 1 when probability['1'] > 0.5. Rows with a
    null feature get null in both. Other input columns are kept.
    """
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    probs = F.create_map(F.lit("0"), p[0], F.lit("1"), p[1])
    predicted = F.when(p[1] > 0.5, F.lit(1)).when(p[1] < 0.5, F.lit(0)).otherwise(F.col("prediction").cast("int"))
    return scored.select(
        *features.columns,
        F.when(complete, predicted).cast("int").alias("predicted_is_delayed"),
        F.when(complete, probs).alias("probability"),
    )


def holdout_flag(voyage_id_col: str = "voyage_id", percent: int = HOLDOUT_PERCENT):
    """True for the held-out voyage ids: a fixed hash of the id, blind to the label."""
    return F.pmod(F.xxhash64(F.col(voyage_id_col)), F.lit(100)) < percent


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of probability['1'] against the label (ties count half)."""
    rows = scored.where(F.col("probability").isNotNull()).select(
        F.col("probability")["1"].alias("score"), F.col(LABEL).cast("double").alias("label")
    )
    if rows.select("label").distinct().count() < 2:
        raise ValueError("the scored rows hold a single class, which has no ROC curve")
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(rows)
