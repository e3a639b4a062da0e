"""Shared helpers for model fitting and evaluation."""

import logging
from datetime import datetime
from typing import Any

from pyspark.ml.feature import HashingTF
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.sources import files

logger = logging.getLogger(__name__)

_EVALUATION_FILE = "evaluation.json"
_PRIOR_WEIGHT = 1e-6

# Upper bound on abs(ln(amount)) for any amount that the ERP can store.
_LOG_LIMIT = 45


def years_since(origin: datetime, timestamp: Expression) -> Column:
    """Return the years from ``origin`` to ``timestamp``; negative for earlier timestamps."""
    return F.datediff(as_column(timestamp), timestamp_ntz_literal(origin)) / 365.25


def bounded_exp(log_value: Expression) -> Column:
    """Exponentiate with clipping, so the result is finite and positive. Null maps to near zero."""
    return F.exp(
        F.least(F.greatest(as_column(log_value), F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT))
    )


def robust_mean(value: Expression) -> Column:
    """Return an outlier-resistant mean aggregate that is as cheap to compute as a sum.

    Values are averaged on the asinh scale, which is logarithmic for large values and supports zero
    and negative ones. With three or more values, the minimum and maximum are excluded.
    """
    scaled = F.asinh(as_column(value))
    count = F.count(scaled)
    trimmed_mean = (F.sum(scaled) - F.min(scaled) - F.max(scaled)) / (count - 2)
    return F.sinh(F.when(count > 2, trimmed_mean).otherwise(F.avg(scaled)))


def add_prior_examples(examples: DataFrame, num_features: int) -> DataFrame:
    """Add a ``weight`` column and two synthetic examples with zero vectors and negligible weight.

    They keep the fit well defined when the training data is empty or has only one distinct label.
    """
    labels_df = examples.sparkSession.range(0, 2, numPartitions=1)
    # Hashing an empty term list gives a sparse zero vector of any required size.
    vectorizer = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    )
    prior_df = vectorizer.transform(
        labels_df.withColumn("terms", F.array().cast("array<string>"))
    ).select(
        "features", F.expr("double(id) AS label"), F.lit(_PRIOR_WEIGHT).alias("weight")
    )
    return examples.selectExpr(
        "features", "double(label) AS label", "1D AS weight"
    ).union(prior_df)


def median_relative_error(estimate: Expression, actual: Expression) -> Column:
    """Return an aggregate for the approximate median of ``abs(estimate - actual) / actual``."""
    actual = as_column(actual).cast("double")
    return F.percentile_approx(
        F.try_divide(F.abs(as_column(estimate) - actual), actual), 0.5
    )


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a Spark ML model, overwriting any model that an earlier run saved at ``path``."""
    model.write().overwrite().save(files.reserve_output_path(spark, path))


def report_evaluation(
    spark: SparkSession, model_dir: str, metrics: dict[str, Any]
) -> None:
    """Log a model's evaluation metrics and save them in ``model_dir``."""
    logger.info("Evaluation of the model in %s: %s", model_dir, metrics)
    files.write_json(spark, files.join_path(model_dir, _EVALUATION_FILE), metrics)


def read_evaluation(spark: SparkSession, model_dir: str) -> dict[str, Any] | None:
    """Read the evaluation metrics that the last training run saved in ``model_dir``."""
    return files.read_json(spark, files.join_path(model_dir, _EVALUATION_FILE))
