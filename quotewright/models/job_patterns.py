"""Multivariate anomaly scoring of jobs by cost, lot size and lead time.

Each job has eight deviation features. Six compare its cost buckets with the part's baseline cost at
that lot size and date; the others are its lot size relative to the part's typical lot size and the
days from release to due date. Their mean and covariance are estimated from closed jobs. The score
is the Mahalanobis distance from that distribution, so labor without the overhead that normally
accompanies it is flagged even if the total looks right.

A part with few closed jobs has no cost baseline. Its jobs are scored on their cost mix against the
jobs of all such parts. ``basis`` is PART for jobs with a baseline and SHOP otherwise.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.codes import CLOSED
from quotewright.functions.columns import coalesce_zero
from quotewright.functions.money import COST_BUCKETS
from quotewright.models import cost_curves, fitting
from quotewright.operators.joins import skew_join, union_all
from quotewright.plans import facts
from quotewright.session import map_concurrently
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources import files
from quotewright.sources.erp import Erp
from quotewright.sources.formats import read_dataset, write_and_reopen
from quotewright.sources.scratch import materialize, scratch_path

FACTORS = (*COST_BUCKETS, "lot_size", "lead_time")
BASES = ("PART", "SHOP")
MIN_CLOSED_JOBS = 5

# With eight normally distributed deviations, about one job in a million exceeds this distance.
ANOMALY_DISTANCE_THRESHOLD = 6.5

# Jobs beyond this many standard deviations in any factor are excluded from training as outliers.
_LEARNING_RANGE = 4
# Minimum standard deviation of a factor, even if it is constant in the training data.
_SPREAD_FLOOR = 0.01

_PIECE_BUCKETS = tuple(bucket for bucket in COST_BUCKETS if bucket != "setup")
_BASELINES_DIR = "habits"
_BASELINE_SCHEMA = ", ".join(
    [cost_curves.CURVE_SCHEMA, *(f"{b}_share double" for b in _PIECE_BUCKETS)]
)
_PATTERNS_FILE = "patterns.json"


@dataclass(frozen=True)
class DeviationModel:
    """The mean and covariance of the eight deviations among normal jobs."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def learn(cls, deviations: DataFrame) -> DeviationModel:
        """Fit on all jobs, then refit without the outliers identified by the initial fit."""
        initial = cls._of(deviations)
        inlier_conditions = (
            f"abs({name} - {mean!r}D) <= {_LEARNING_RANGE * stddev!r}D"
            for name, mean, stddev in zip(
                FACTORS, initial.mean, initial.spreads, strict=True
            )
        )
        return cls._of(deviations.filter(" AND ".join(inlier_conditions)))

    @classmethod
    def _of(cls, deviations: DataFrame) -> DeviationModel:
        pairs = list(combinations_with_replacement(range(len(FACTORS)), 2))
        moments = deviations.selectExpr(
            *(f"coalesce(avg({name}), 0)" for name in FACTORS),
            *(
                f"coalesce(avg({FACTORS[i]} * {FACTORS[j]}), {int(i == j)})"
                for i, j in pairs
            ),
        ).first()
        mean = list(moments[: len(FACTORS)])
        products = moments[len(FACTORS) :]
        covariance = np.zeros((len(FACTORS), len(FACTORS)))
        for (i, j), product in zip(pairs, products, strict=True):
            covariance[i, j] = covariance[j, i] = product - mean[i] * mean[j]
        return cls(
            mean, (covariance + np.eye(len(FACTORS)) * _SPREAD_FLOOR**2).tolist()
        )

    @property
    def spreads(self) -> list[float]:
        """Each factor's standard deviation."""
        return np.sqrt(np.diag(self.covariance)).tolist()

    def score(self, deviations: DataFrame) -> DataFrame:
        """Return each job's Mahalanobis distance and the factor with its most extreme z-score."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = (
            " + ".join(
                f"{weight!r}D * {name}"
                for weight, name in zip(row, FACTORS, strict=True)
            )
            for row in whitening
        )
        z_scores = (
            f"struct(abs({name}) / {stddev!r}D AS strength, '{name}' AS name)"
            for name, stddev in zip(FACTORS, self.spreads, strict=True)
        )
        job_cols = ("part_number", "status", "basis")
        return (
            deviations.selectExpr(
                "job_no", *job_cols, *map(_centered_deviation_sql, FACTORS, self.mean)
            )
            .selectExpr(
                "job_no AS fjobno",
                *job_cols,
                f"sqrt({' + '.join(f'pow({term}, 2)' for term in whitened)}) AS anomaly_score",
                f"greatest({', '.join(z_scores)}).name AS main_factor",
            )
            .withColumn(
                "is_anomaly", F.col("anomaly_score") > ANOMALY_DISTANCE_THRESHOLD
            )
        )


def train(erp: Erp, model_dir: str) -> DataFrame:
    """Fit and save the part baselines and deviation models, and return every job's score."""
    spark = erp.spark
    shares = {
        f"{bucket}_share": fitting.robust_mean(
            f"try_divide(double({bucket}), total_cost - setup)"
        )
        for bucket in _PIECE_BUCKETS
    }
    baselines = cost_curves.fit_curves(
        facts.get_costed_jobs(erp).filter("total_cost > greatest(setup, 0)"),
        DEFAULT_AS_OF,
        **shares,
    ).filter(F.col("jobs") >= MIN_CLOSED_JOBS)
    baselines = write_and_reopen(baselines, files.join_path(model_dir, _BASELINES_DIR))
    deviations = materialize(
        _compute_deviations(facts.with_costs(erp, erp.jobs), baselines)
    )
    train_df = deviations.filter(F.col("status") == CLOSED).dropna(subset=FACTORS)
    models = map_concurrently(
        spark,
        DeviationModel.learn,
        [train_df.filter(F.col("basis") == basis) for basis in BASES],
    )
    files.write_json(
        spark, files.join_path(model_dir, _PATTERNS_FILE), [*map(asdict, models)]
    )
    return _score_deviations(deviations, models)


def score(jobs: DataFrame, model_dir: str) -> DataFrame:
    """Score jobs with the model in ``model_dir``. ``jobs`` must include the six cost buckets."""
    spark = jobs.sparkSession
    baselines = read_dataset(
        spark, files.join_path(model_dir, _BASELINES_DIR), _BASELINE_SCHEMA
    )
    saved_params = files.read_json(spark, files.join_path(model_dir, _PATTERNS_FILE))
    return _score_deviations(
        _compute_deviations(jobs, baselines),
        [DeviationModel(**params) for params in saved_params],
    )


def job_pattern_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score of every job in ``data_dir``."""
    return train(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "job-pattern-model")
    )


def _compute_deviations(jobs: DataFrame, baselines: DataFrame) -> DataFrame:
    years = coalesce_zero(fitting.years_since(DEFAULT_AS_OF, "released_at"))
    quantity = F.expr("if(quantity > 0, quantity, lot_size)")
    with_baselines = skew_join(jobs, baselines, ["part_number"]).withColumns(
        {
            "usual_pieces": cost_curves.piece_cost_at(years) * quantity,
            "usual_setup": cost_curves.setup_cost_at(years),
            "familiar": F.isnotnull("jobs"),
            "booked": F.expr(
                " + ".join(f"abs(double({bucket}))" for bucket in COST_BUCKETS)
            ),
        }
    )

    def deviation_sql(bucket: str) -> str:
        expected = (
            "usual_setup" if bucket == "setup" else f"usual_pieces * {bucket}_share"
        )
        scaled_residual = (
            f"asinh(({bucket} - {expected}) / (usual_pieces + usual_setup))"
        )
        return (
            f"if(familiar, {scaled_residual}, try_divide({bucket}, booked)) AS {bucket}"
        )

    return with_baselines.selectExpr(
        "job_no",
        "part_number",
        "status",
        "if(familiar, 'PART', 'SHOP') AS basis",
        *map(deviation_sql, COST_BUCKETS),
        "asinh(quantity) - coalesce(asinh(lot_size), 0) AS lot_size",
        "double(datediff(due_at, released_at)) AS lead_time",
    )


def _centered_deviation_sql(factor: str, mean: float) -> str:
    """Build SQL that mean-centers a deviation. Nulls are imputed with the mean."""
    centered = f"coalesce({factor} - {mean!r}D, 0)"
    if factor in COST_BUCKETS:
        # An unfinished job has only partial costs, so count only overruns of the part's baseline.
        centered = f"if(status = '{CLOSED}', {centered}, if(basis = 'PART', greatest({centered}, 0), 0))"
    return f"{centered} AS {factor}"


def _score_deviations(deviations: DataFrame, models: list[DeviationModel]) -> DataFrame:
    return union_all(
        model.score(deviations.filter(F.col("basis") == basis))
        for basis, model in zip(BASES, models, strict=True)
    )
