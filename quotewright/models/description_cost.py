"""Estimate a part's cost from its description alone.

Ridge regression learns a cost multiplier for each word: a gearbox costs more than a washer, and
titanium more than steel. Numbers are binned by magnitude, so 82mm and 85mm map to the same term.
Feature hashing lets every term contribute without an explicit vocabulary.

Most hashed features are unused, and the solver holds dozens of dense vectors of the model's size.
The model is therefore restricted to active features; the rest would not affect predictions.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.text import words
from quotewright.models import fitting
from quotewright.operators.joins import union_all
from quotewright.plans.requests import lines_with_part
from quotewright.session import map_concurrently
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path, exists
from quotewright.sources.scratch import (
    iter_values,
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_path,
)

FOLDS = 3

# Hash buckets per distinct term, to keep collisions rare. They increase once the cap is reached.
_FEATURES_PER_TERM = 32
_MOST_FEATURES = 2**22
# Larger models are fitted sequentially, so only one solver's vectors are in memory at a time.
_MOST_FEATURES_SIDE_BY_SIDE = 2**16
# Regularization strength, as a pseudo-count of parts that shrinks each multiplier toward 1.
_PRIOR_PARTS = 0.5

_PIPELINE = "pipeline"
_IN_USE = "features_in_use"
_DESCRIBED = "trim(description) <> ''"


def get_known_parts(erp: Erp) -> DataFrame:
    """Return one ``description`` and ``known_cost`` for each item master part that has both."""
    return (
        erp.items.filter(f"standard_cost > 0 AND {_DESCRIBED}")
        .groupBy("part_number")
        .agg(
            *exprs(
                "min(description) AS description", "max(standard_cost) AS known_cost"
            )
        )
    )


def find_new_parts(erp: Erp) -> DataFrame:
    """Return the requested parts missing from the item master, with their first ``description``."""
    return (
        lines_with_part(erp.rfq)
        .filter(_DESCRIBED)
        .groupBy("part_number")
        .agg(F.expr("min_by(description, line_no) AS description"))
        .join(erp.items.select("part_number").distinct(), "part_number", "left_anti")
    )


def estimate_costs(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``estimated_cost``, predicted from ``description`` by the model in ``model_dir``."""
    spark = df.sparkSession
    active_features_path = join_path(model_dir, _PIPELINE, _IN_USE)
    vectorizer, ridge = PipelineModel.load(join_path(model_dir, _PIPELINE)).stages
    hashed_df = vectorizer.transform(df.withColumn("terms", _tokenize_description()))
    # Models from earlier releases have no active feature list and cover every hashed feature.
    if exists(spark, active_features_path):
        hashed_df = _reindex_features(
            hashed_df, spark.read.parquet(active_features_path)
        )
    scored_df = ridge.transform(hashed_df)
    return scored_df.select(
        *df.columns, fitting.bounded_exp("prediction").alias("estimated_cost")
    )


def train(erp: Erp, model_dir: str) -> DataFrame:
    """Train and save a model on all known parts, and estimate the cost of known and new parts.

    Known parts get out-of-fold predictions, from a model that was not trained on their description
    or cost. This cross-validation indicates how reliable the estimates for new parts are.
    """
    spark = erp.require("rfq", "inmast").spark
    labeled_df, label_stats = materialize_measured(
        get_known_parts(erp).select(
            *exprs("part_number", "known_cost", "ln(known_cost) AS label"),
            F.expr(f"pmod(xxhash64(description), {FOLDS}) AS fold"),
            _tokenize_description().alias("terms"),
        ),
        median=F.expr("percentile_approx(label, 0.5)"),
        parts=F.expr("count(*)"),
    )
    terms_df = labeled_df.selectExpr("explode(terms) AS term")
    (num_terms,) = terms_df.agg(F.approx_count_distinct("term")).first()
    num_features = min(
        1 << (_FEATURES_PER_TERM * num_terms).bit_length(), _MOST_FEATURES
    )
    vectorizer = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    )
    hashed_df = vectorizer.transform(labeled_df).drop("terms")
    active_features, num_active = materialize_counted(
        hashed_df.select(
            F.explode(_hashed_feature_indices()).alias("feature")
        ).distinct()
    )
    examples = materialize(_reindex_features(hashed_df, active_features))

    def fit_excluding_fold(fold: int | None) -> LinearRegressionModel:
        train_df = examples.filter(~F.col("fold").eqNullSafe(fold))
        ridge = LinearRegression(
            solver="l-bfgs",
            regParam=_PRIOR_PARTS / max(label_stats["parts"], 1),
            standardization=False,
            weightCol="weight",
            tol=1e-4,
        )
        return ridge.fit(fitting.add_prior_examples(train_df, max(num_active, 1)))

    holdout_folds = [*range(FOLDS), None]
    if num_active <= _MOST_FEATURES_SIDE_BY_SIDE:
        *fold_models, final_model = map_concurrently(
            spark, fit_excluding_fold, holdout_folds
        )
    else:
        *fold_models, final_model = map(fit_excluding_fold, holdout_folds)
    fitting.save_model(
        spark, PipelineModel([vectorizer, final_model]), join_path(model_dir, _PIPELINE)
    )
    active_features.write.parquet(join_path(model_dir, _PIPELINE, _IN_USE))
    cv_predictions, metrics = materialize_measured(
        union_all(
            model.transform(examples.filter(F.col("fold") == fold)).drop("features")
            for fold, model in enumerate(fold_models)
        ),
        known_parts=F.expr("count(*)"),
        model_error=F.expr("avg(abs(prediction - label))"),
        baseline_error=F.avg(F.abs(F.col("label") - label_stats["median"])),
    )
    fitting.report_evaluation(spark, model_dir, metrics)
    known_estimates = cv_predictions.select(
        *exprs("part_number", "'KNOWN' AS kind", "known_cost"),
        fitting.bounded_exp("prediction").alias("estimated_cost"),
    )
    new_estimates = estimate_costs(find_new_parts(erp), model_dir).selectExpr(
        "part_number", "'NEW' kind", "estimated_cost"
    )
    return known_estimates.unionByName(new_estimates, allowMissingColumns=True)


def description_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate costs from descriptions for the known and new parts in ``data_dir``."""
    return train(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "description-model")
    )


def _hashed_feature_indices() -> Column:
    return F.unwrap_udt("features")["indices"]


def _reindex_features(hashed_df: DataFrame, active_features: DataFrame) -> DataFrame:
    """Reindex ``features`` by position in the sorted ``active_features``, dropping all others."""
    # Driver memory is bounded: at most _MOST_FEATURES indices of four bytes each.
    active_indices = np.sort(np.fromiter(iter_values(active_features), np.int32))
    active_bc = hashed_df.sparkSession.sparkContext.broadcast(active_indices)
    size = max(len(active_indices), 1)

    @F.udf(returnType=VectorUDT(), useArrow=False)
    def reindex(indices):
        starts, ends = (
            active_bc.value.searchsorted(np.int32(indices), side)
            for side in ("left", "right")
        )
        new_indices = starts[starts < ends]
        return SparseVector(size, new_indices, np.ones(len(new_indices)))

    return hashed_df.withColumn("features", reindex(_hashed_feature_indices()))


def _tokenize_description() -> Column:
    """Tokenize the description, binning leading numbers on a log scale: 82mm becomes 13~mm."""

    def normalize_term(word: Column) -> Column:
        number = F.regexp_extract(word, "^[0-9]{1,15}", 0).try_cast("double")
        magnitude = F.round(F.log2(number + 1) * 2).cast("int")
        return F.coalesce(
            F.concat(magnitude, F.regexp_replace(word, "^[0-9]+", "~")), word
        )

    return F.transform(words("description"), normalize_term)
