"""Predict a job's unit cost from its part, lot size and date.

Parts with job history use a fitted cost curve. New parts fall back to a regression on the item
master's standard cost. For parts with few jobs, the two estimates are blended.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.dates import timestamp_ntz_literal, years_before
from quotewright.models import cost_curves, fitting
from quotewright.operators.joins import skew_join
from quotewright.plans import facts
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources import files
from quotewright.sources.erp import Erp
from quotewright.sources.formats import read_dataset, write_dataset
from quotewright.sources.scratch import materialize_measured, scratch_path

# Blending weight of the standard-cost estimate, as an equivalent number of the part's own jobs.
_STANDARD_WEIGHT = 0.25

_FEATURES = (
    "coalesce(log_standard, 0)",
    "double(log_standard IS NULL)",
    "ln(quantity)",
    "1 / greatest(double(quantity), 1)",
    "years",
)


@dataclass(frozen=True)
class UnitCostModel:
    """A fitted unit cost model. ``curves`` is a DataFrame, as every part ever built has a curve."""

    cutoff: datetime
    curves: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, jobs: DataFrame, items: DataFrame, cutoff: datetime) -> UnitCostModel:
        """Fit the model on costed jobs, which must have a positive unit cost."""
        train_df = _with_features(jobs, items, cutoff).withColumn(
            "label", F.log("unit_cost")
        )
        ridge = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
        regression = ridge.fit(fitting.add_prior_examples(train_df, len(_FEATURES)))
        return cls(cutoff, cost_curves.fit_curves(jobs, cutoff), regression)

    def predict(self, jobs: DataFrame, items: DataFrame) -> DataFrame:
        """Add ``predicted_cost`` based on each job's part, release date and positive quantity."""
        features_df = _with_features(jobs, items, self.cutoff)
        scored = skew_join(
            self.regression.transform(features_df), self.curves, ["part_number"]
        )
        standard_pred = F.col("prediction")
        curve_pred = F.log(cost_curves.unit_cost_at("years", "quantity"))
        weight = F.expr(
            f"if(log_standard IS NULL, 1D, jobs / (jobs + {_STANDARD_WEIGHT}D))"
        )
        blended = F.coalesce(
            weight * curve_pred + (1 - weight) * standard_pred, standard_pred
        )
        return scored.select(
            *jobs.columns, fitting.bounded_exp(blended).alias("predicted_cost")
        )

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        spark = self.curves.sparkSession
        write_dataset(self.curves, files.join_path(model_dir, "curves"))
        fitting.save_model(
            spark, self.regression, files.join_path(model_dir, "regression")
        )
        parameters = {"cutoff": self.cutoff.isoformat()}
        files.write_json(spark, files.join_path(model_dir, "model.json"), parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UnitCostModel:
        """Load a saved model from ``model_dir``."""
        regression = LinearRegressionModel.load(
            files.join_path(model_dir, "regression")
        )
        parameters = files.read_json(spark, files.join_path(model_dir, "model.json"))
        curves = read_dataset(
            spark, files.join_path(model_dir, "curves"), cost_curves.CURVE_SCHEMA
        )
        return cls(datetime.fromisoformat(parameters["cutoff"]), curves, regression)


def train(
    erp: Erp, model_dir: str, cutoff: datetime = years_before(DEFAULT_AS_OF, 1)
) -> DataFrame:
    """Train on jobs before ``cutoff``, save the model, and return predictions for later jobs.

    The evaluation compares the model's error with a baseline that predicts the part's median cost.
    """
    erp.require("inmast", *facts.JOB_TABLES)
    is_train = F.col("released_at") < timestamp_ntz_literal(cutoff)
    median = F.percentile_approx(
        F.when(is_train, F.expr("double(unit_cost)")), 0.5, 1000
    )
    cols = (
        "job_no",
        "part_number",
        "quantity",
        "released_at",
        "setup",
        "total_cost",
        "unit_cost",
    )
    jobs, train_stats = materialize_measured(
        facts.get_costed_jobs(erp).filter("unit_cost > 0").select(*cols),
        median_cost=median,
    )
    UnitCostModel.fit(jobs.filter(is_train), erp.items, cutoff).save(model_dir)
    predictions = UnitCostModel.load(erp.spark, model_dir).predict(
        jobs.filter(~is_train), erp.items
    )
    part_medians = (
        jobs.filter(is_train).groupBy("part_number").agg(median.alias("median_cost"))
    )
    baseline = F.coalesce("median_cost", F.lit(train_stats["median_cost"]))
    scored, metrics = materialize_measured(
        skew_join(predictions, part_medians, ["part_number"]),
        test_jobs=F.expr("count(*)"),
        model_error=fitting.median_relative_error("predicted_cost", "unit_cost"),
        baseline_error=fitting.median_relative_error(baseline, "unit_cost"),
    )
    fitting.report_evaluation(erp.spark, model_dir, metrics)
    return scored.selectExpr(
        "job_no AS fjobno", "part_number", "unit_cost AS actual_cost", "predicted_cost"
    )


def unit_cost_prediction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual unit costs for the last year of jobs in ``data_dir``."""
    return train(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "unit-cost-model")
    )


def _with_features(jobs: DataFrame, items: DataFrame, cutoff: datetime) -> DataFrame:
    standard_costs = items.groupBy("part_number").agg(
        F.expr("avg(ln(standard_cost)) AS log_standard")
    )
    return (
        skew_join(jobs, standard_costs, ["part_number"])
        .withColumn("years", fitting.years_since(cutoff, "released_at"))
        .withColumn("features", array_to_vector(F.array(*exprs(*_FEATURES))))
    )
