"""Tests that the models outperform their baselines on held-out data without target leakage."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from quotewright import Erp
from quotewright.models import (
    cost_clusters,
    cost_forecast,
    description_cost,
    job_patterns,
    quote_win,
    unit_cost,
)
from quotewright.models.fitting import read_evaluation
from quotewright.plans import facts, facts_sql, quoting_sql
from tests.builders import ErpBuilder
from tests.comparison import assert_same_rows, collect_sorted_rows, sql_rows

POSITIVE_COST_JOBS = f"{facts_sql.COSTED_JOBS} WHERE unit_cost > 0"
QUARTERLY_COSTS = f"""(
    SELECT part_number, date_trunc('quarter', fact_rel)::DATE AS quarter,
        {facts_sql.divide_sql("sum(total)", "sum(fquantity)")} AS cost
    FROM {facts_sql.COSTED_JOBS} WHERE total > 0 GROUP BY part_number, quarter
)"""


def inflate_later_labor_costs(erp):
    """Return a copy of the ERP tables with inflated labor costs for jobs from July 2024 onward."""
    job_flags_df = erp.stored("jomast").selectExpr(
        "fjobno", "fact_rel >= '2024-07-01' AS later"
    )
    costs_df = erp.stored("jopact").join(job_flags_df, "fjobno", "left")
    return erp.with_tables(
        jopact=costs_df.withColumn("flabact", F.expr("flabact + if(later, 9000, 0)"))
    )


def median_relative_error(estimates, actuals):
    return np.median(np.abs(np.array(estimates, float) / np.array(actuals, float) - 1))


def test_unit_cost_model_beats_part_median_baseline(spark, data_dir, tmp_path):
    erp = Erp.from_folder(spark, data_dir)
    rows = collect_sorted_rows(unit_cost.train(erp, str(tmp_path)))
    holdout_sql = f"""SELECT fjobno, part_number, unit_cost FROM {POSITIVE_COST_JOBS}
        AND fact_rel >= '2024-07-01'"""
    assert_same_rows([row[:3] for row in rows], sql_rows(holdout_sql, data_dir))
    medians = f"""SELECT part_number, median(unit_cost) FROM {POSITIVE_COST_JOBS}
        AND fact_rel < '2024-07-01' GROUP BY ROLLUP (part_number)"""
    medians = dict(sql_rows(medians, data_dir))
    _, parts, actuals, predictions = zip(*rows, strict=True)
    baseline_error = median_relative_error(
        [medians.get(part, medians[None]) for part in parts], actuals
    )
    assert median_relative_error(predictions, actuals) < 0.7 * baseline_error
    metrics = read_evaluation(spark, str(tmp_path))
    assert metrics["model_error"] == pytest.approx(
        median_relative_error(predictions, actuals), rel=0.01
    )
    assert metrics["baseline_error"] == pytest.approx(baseline_error, rel=0.1)

    retrained_predictions = unit_cost.train(
        inflate_later_labor_costs(erp), str(tmp_path)
    )
    retrained_predictions = dict(
        collect_sorted_rows(retrained_predictions, "fjobno", "predicted_cost")
    )
    assert [retrained_predictions[row[0]] for row in rows] == pytest.approx(predictions)


def test_cost_forecast_beats_last_quarter_baseline(spark, data_dir, tmp_path):
    erp = Erp.from_folder(spark, data_dir)
    rows = collect_sorted_rows(cost_forecast.train(erp, str(tmp_path)))
    baseline_sql = f"""SELECT part_number, arg_max(cost, quarter) FROM {QUARTERLY_COSTS}
        WHERE quarter < '2024-07-01' GROUP BY part_number HAVING count(*) >= 4"""
    baseline_costs = dict(sql_rows(baseline_sql, data_dir))
    actual_costs = {
        row[:2]: row[2] for row in sql_rows(f"FROM {QUARTERLY_COSTS}", data_dir)
    }
    quarters = [date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1)]
    assert [(part, quarter, actual) for part, quarter, _, actual in rows] == [
        (part, quarter, actual_costs.get((part, quarter)))
        for part in sorted(baseline_costs)
        for quarter in quarters
    ]
    parts, _, forecasts, actuals = zip(*(row for row in rows if row[3]), strict=True)
    baseline_error = median_relative_error(
        [baseline_costs[part] for part in parts], actuals
    )
    assert median_relative_error(forecasts, actuals) < 0.9 * baseline_error
    assert read_evaluation(spark, str(tmp_path))["baseline_error"] == pytest.approx(
        baseline_error, rel=0.01
    )

    short_horizon_df = cost_forecast.train(
        inflate_later_labor_costs(erp), str(tmp_path), datetime(2024, 8, 9), 1
    )
    assert [row[2] for row in collect_sorted_rows(short_horizon_df)] == pytest.approx(
        [row[2] for row in rows[::4]]
    )


def test_description_model_beats_median_baseline(spark, data_dir, tmp_path):
    erp = Erp.from_folder(spark, data_dir)
    estimates_pdf = (
        description_cost.train(erp, str(tmp_path)).toPandas().set_index("part_number")
    )
    known_pdf = estimates_pdf[estimates_pdf.kind == "KNOWN"]
    log_costs = np.log(known_pdf.known_cost.astype(float))
    log_mae = (np.log(known_pdf.estimated_cost) - log_costs).abs().mean()
    assert log_mae < 0.25 * (log_costs - log_costs.median()).abs().mean()
    assert read_evaluation(spark, str(tmp_path))["model_error"] == pytest.approx(
        log_mae
    )
    new_parts_sql = f"""SELECT DISTINCT part_number FROM {facts_sql.RFQ} ANTI JOIN {facts_sql.ITEMS}
        USING (part_number) WHERE part_number <> '' AND trim(description, ' ') <> ''"""
    assert_same_rows(
        [(part,) for part in estimates_pdf.index[estimates_pdf.kind == "NEW"]],
        sql_rows(new_parts_sql, data_dir),
    )

    part = known_pdf.index.min()
    is_target_part = F.upper(F.rtrim("fpartno")) == part
    inflated_items_df = erp.stored("inmast").withColumn(
        "fstdcost", F.col("fstdcost") * F.when(is_target_part, 999).otherwise(1)
    )
    retrained_df = description_cost.train(
        erp.with_tables(inmast=inflated_items_df), str(tmp_path)
    )
    estimate = retrained_df.where(F.col("part_number") == part).first().estimated_cost
    assert estimate == pytest.approx(known_pdf.estimated_cost[part])


def test_description_model_learns_from_thousands_of_rare_terms(spark, tmp_path):
    builder = ErpBuilder()
    rng = np.random.default_rng(1)
    for noun_id, cost in enumerate(rng.lognormal(4, 1.5, 5000)):
        for size_id, factor in enumerate((1, 1.5, 2, 3, 4)):
            description = f"noun{noun_id} size{size_id}"
            builder.item(
                description,
                description=description,
                standard_cost=round(cost * factor, 4),
            )
    description_cost.train(builder.erp(spark), str(tmp_path))
    metrics = read_evaluation(spark, str(tmp_path))
    assert metrics["model_error"] < 0.5 * metrics["baseline_error"]


def test_description_model_feature_count_is_bounded_by_vocabulary_size(
    spark, tmp_path, monkeypatch
):
    builder = ErpBuilder().request("PLAIN", description="steel noun3")
    builder.request("WORDY", description="steel noun3 unheard").request(
        "WORDLESS", description="?"
    )
    for noun_id in range(20):
        for material, factor in (("steel", 1), ("titanium", 8)):
            description = f"{material} noun{noun_id}"
            builder.item(
                description,
                description=description,
                standard_cost=(noun_id + 1) * factor,
            )

    def train_and_collect_estimates():
        estimates_df = description_cost.train(builder.erp(spark), str(tmp_path))
        return dict(collect_sorted_rows(estimates_df, "part_number", "estimated_cost"))

    estimates = train_and_collect_estimates()
    assert PipelineModel.load(str(tmp_path / "pipeline")).stages[-1].numFeatures <= 22
    assert estimates["WORDY"] == estimates["PLAIN"] == pytest.approx(4, rel=0.3)
    assert 1 < estimates["WORDLESS"] < 160

    monkeypatch.setattr(description_cost, "_MOST_FEATURES_SIDE_BY_SIDE", 10)
    monkeypatch.delattr(description_cost, "map_concurrently")
    assert train_and_collect_estimates() == pytest.approx(estimates)


def test_estimate_costs_supports_saved_model_with_all_hashed_features(spark, tmp_path):
    parts_df = spark.sql(
        "VALUES ('washer', 2), ('gearbox', 900) AS parts(description, cost)"
    )
    vectorizer = HashingTF(numFeatures=64, inputCol="terms", outputCol="features")
    model = Pipeline(stages=[vectorizer, LinearRegression(solver="l-bfgs")]).fit(
        parts_df.selectExpr("array(description) AS terms", "ln(cost) AS label")
    )
    model.save(str(tmp_path / "pipeline"))
    rows = collect_sorted_rows(
        description_cost.estimate_costs(parts_df, str(tmp_path)),
        "cost",
        "estimated_cost",
    )
    assert dict(rows) == pytest.approx({2: 2, 900: 900}, rel=1e-3)


def test_quote_win_model_ranks_wins_above_losses_without_leakage(
    spark, data_dir, tmp_path
):
    erp = Erp.from_folder(spark, data_dir)
    rows = collect_sorted_rows(quote_win.train(erp, str(tmp_path)))
    labels_sql = f"""SELECT line_no, if(received_at < '2025-04-01', won, NULL)
        FROM ({quoting_sql.QUOTE_CONVERSION}) JOIN rfq USING (line_no)
        WHERE received_at >= '2025-01-01'"""
    assert_same_rows(
        [(line_no, won) for line_no, _, won in rows], sql_rows(labels_sql, data_dir)
    )
    won_scores, lost_scores = (
        np.array([p for _, p, label in rows if label is outcome])
        for outcome in (True, False)
    )
    roc_auc = (np.sign(won_scores[:, None] - lost_scores[None, :]).mean() + 1) / 2
    assert roc_auc > 0.78
    assert read_evaluation(spark, str(tmp_path))["roc_area"] == pytest.approx(
        roc_auc, abs=0.005
    )

    truncated_erp = erp.with_tables(
        somast=erp.stored("somast").where("forderdate < '2025-02-14'")
    )
    retrained_scores = dict(
        collect_sorted_rows(
            quote_win.train(truncated_erp, str(tmp_path)), "line_no", "win_probability"
        )
    )
    early_lines = {
        line_no
        for (line_no,) in collect_sorted_rows(
            erp.rfq.where("received_at < '2025-02-15'"), "line_no"
        )
    }
    assert all(
        retrained_scores[line_no] == pytest.approx(p, abs=1e-6)
        for line_no, p, _ in rows
        if line_no in early_lines
    )


def test_quote_win_rejects_label_window_overlapping_scoring_period(spark, tmp_path):
    with pytest.raises(ValueError, match="settled"):
        quote_win.train(
            Erp.from_frames(spark), str(tmp_path), learn_before=datetime(2024, 12, 1)
        )


def test_four_cost_clusters_explain_most_variance(spark, data_dir, tmp_path):
    assignments_pdf = cost_clusters.train(
        Erp.from_folder(spark, data_dir), str(tmp_path)
    ).toPandas()
    shares_pdf = assignments_pdf[list(cost_clusters.SHARE_COLUMNS)]
    assert np.allclose(shares_pdf.sum(axis=1), 1) and (shares_pdf >= 0).all(axis=None)
    within_cluster_sse = (
        (
            (shares_pdf - shares_pdf.groupby(assignments_pdf.cluster).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        < 0.5 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )
    clusters_pdf = (
        pd.read_parquet(tmp_path / "clusters").set_index("cluster").sort_index()
    )
    assert (
        clusters_pdf.parts.to_dict() == assignments_pdf.cluster.value_counts().to_dict()
    )
    assert list(clusters_pdf.index) == [0, 1, 2, 3]
    assert np.allclose(
        clusters_pdf[shares_pdf.columns],
        shares_pdf.groupby(assignments_pdf.cluster).mean(),
    )


def test_injected_anomalies_are_flagged_with_correct_main_factor(
    spark, data_dir, tmp_path
):
    erp = Erp.from_folder(spark, data_dir)
    sample_sql = f"""SELECT fjobno FROM {POSITIVE_COST_JOBS} AND least(fmatlact, fovhdact) > 0.1 * total
        QUALIFY count(*) OVER (PARTITION BY part_number) >= 20 ORDER BY hash(fjobno) LIMIT 40"""
    sampled_jobs = [job for (job,) in sql_rows(sample_sql, data_dir)]
    has_decimal_error, has_misclassified_overhead = (
        F.col("fjobno").isin(jobs) for jobs in (sampled_jobs[:20], sampled_jobs[20:])
    )
    corrupted_costs_df = erp.stored("jopact").withColumns(
        {
            "fmatlact": F.col("fmatlact") * F.when(has_decimal_error, 10).otherwise(1),
            "fovhdact": F.when(has_misclassified_overhead, 0).otherwise(
                F.col("fovhdact")
            ),
            "fothract": F.col("fothract")
            + F.when(has_misclassified_overhead, F.col("fovhdact")).otherwise(0),
        }
    )
    erp = erp.with_tables(jopact=corrupted_costs_df)
    scores_pdf = job_patterns.train(erp, str(tmp_path)).toPandas().set_index("fjobno")
    assert len(scores_pdf) == erp.jobs.count() and scores_pdf.index.is_unique
    assert (
        scores_pdf.is_anomaly[sampled_jobs].all()
        and scores_pdf.is_anomaly.mean() < 0.08
    )
    assert (
        list(scores_pdf.main_factor[sampled_jobs]) == ["material"] * 20 + ["other"] * 20
    )
    rescored_pdf = job_patterns.score(
        facts.with_costs(erp, erp.jobs), str(tmp_path)
    ).toPandas()
    assert np.allclose(
        rescored_pdf.anomaly_score, scores_pdf.anomaly_score[rescored_pdf.fjobno]
    )


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (unit_cost.unit_cost_prediction_query, "predicted_cost", 1e-300, 1e300),
        (cost_forecast.cost_forecast_query, "forecast_cost", 1e-300, 1e300),
        (description_cost.description_cost_query, "estimated_cost", 1e-300, 1e300),
        (quote_win.quote_win_query, "win_probability", 0, 1),
        (cost_clusters.cost_clusters_query, "cluster", 0, 3),
        (job_patterns.job_pattern_scores_query, "anomaly_score", 0, 1e300),
    ],
)
def test_scores_are_finite_and_in_range_for_edge_case_rows(
    spark, odd_dir, query, column, lowest, highest
):
    scores = [score for (score,) in query(spark, odd_dir).select(column).collect()]
    assert scores and all(
        math.isfinite(score) and lowest <= score <= highest for score in scores
    )
