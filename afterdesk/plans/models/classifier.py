"""Shared helpers to train, save and evaluate logistic regression models."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.folders import Folder

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2024-01-01"
MODEL_FOLDER = "model"
METRICS_FILE = "quality.json"

_NUM_HASHED_FEATURES = 2**12
_SCORE_DECIMALS = 4


def is_held_out(key: str, fraction: float = 0.2) -> Column:
    """Return whether a row is in the holdout set; rows with the same ``key`` share a split."""
    return F.xxhash64(key) >= int(2**63 * (1 - 2 * fraction))


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a hasher for categorical features, so unseen and null values need no handling."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )


def fit_and_save(
    examples: DataFrame, encoder: Transformer, folder: Folder
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label``, save it and return the reloaded model.

    Identical ``examples`` must be aggregated into one row with a ``count``, so that each optimizer
    iteration scans the distinct feature combinations rather than the full dataset.
    """
    observation = Observation()
    weighted = scratch.materialize(
        examples.observe(observation, F.sum("count").alias("examples"))
    )
    # Laplace smoothing: add one featureless example per class so small datasets can still be fit.
    empty_arrays = {
        name: F.array() for name, dtype in weighted.dtypes if dtype.startswith("array")
    }
    prior = folder.spark.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("label"), F.lit(1).alias("count")
    )
    training = weighted.unionByName(
        prior.withColumns(empty_arrays), allowMissingColumns=True
    )
    # This L2 penalty equals a standard normal prior on each coefficient, for any dataset size.
    reg_param = 1 / ((observation.get["examples"] or 0) + 2)
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    model = Pipeline(stages=[encoder, regression]).fit(
        training.withColumn("label", F.col("label").cast("double"))
    )
    path = (folder / MODEL_FOLDER).path
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def with_score(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add the predicted probability of the positive class as column ``name``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(name))


def report_model_metrics(
    scored: DataFrame,
    score_col: str,
    label: Column,
    folder: Folder,
    threshold: float = 0.5,
) -> None:
    """Log and save classification metrics for ``score_col`` on rows with a non-null ``label``."""
    grouped = scored.where(label.isNotNull()).groupBy(
        F.round(score_col, _SCORE_DECIMALS).alias("score"),
        label.cast("double").alias("label"),
    )
    score_counts = scratch.materialize(grouped.agg(F.count("*").alias("weight")))

    def weighted_mean(value: Column, condition: Column) -> Column:
        weight = F.when(condition, F.col("weight"))
        return F.try_divide(F.sum(weight * value.cast("double")), F.sum(weight))

    all_rows = F.lit(True)
    is_positive = F.col("label") == 1
    is_flagged = F.col("score") >= threshold
    summary = score_counts.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("rows"),
        weighted_mean(is_positive, all_rows).alias("positive_share"),
        weighted_mean(F.col("score"), all_rows).alias("mean_score"),
        weighted_mean(is_positive, is_flagged).alias("precision"),
        weighted_mean(is_flagged, is_positive).alias("recall"),
    )
    metrics = {
        **summary.first().asDict(),
        "threshold": threshold,
        "area_under_roc": None,
    }
    if metrics["positive_share"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="weight"
        )
        metrics["area_under_roc"] = evaluator.evaluate(score_counts)
    folder.write_note(METRICS_FILE, metrics)
    logger.info("Quality on rows that the model has not seen: %s", metrics)
