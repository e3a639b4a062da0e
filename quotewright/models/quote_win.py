"""Predict the probability that an RFQ line converts to an order, so estimators can prioritize.

The logistic regression uses point-in-time features as of the start of the day the RFQ was received:
the frequency and recency of the customer's orders for the part, how often they requested a quote
for it, their overall order frequency, and attributes of the request.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.models import fitting
from quotewright.operators.joins import skew_join, union_all
from quotewright.operators.sliced_window import last_before, over_groups, running_sum
from quotewright.plans import facts
from quotewright.plans.quoting import CONVERSION_DAYS, with_quote_conversion
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.scratch import materialize, scratch_path

_PART_CUSTOMER_KEY = ["part_number", "customer_no"]
_CLASSIFIER_DIR = "classifier"
_FEATURES = (
    "double(orders_before > 0)",
    "log1p(orders_before)",
    "coalesce(log1p(datediff(day, last_ordered)), 0)",
    "log1p(requests_before)",
    "log1p(coalesce(customer_orders_before, 0))",
    "double(in_master IS TRUE)",
    "ln(quote_lines)",
    "log1p(greatest(quantity, 0))",
)


def with_features(erp: Erp, rfq_lines: DataFrame) -> DataFrame:
    """Add ``features`` to lines of ``erp.rfq``, using only history from before each line's date."""
    order_events = facts.get_dated_order_lines(erp).selectExpr(
        *_PART_CUSTOMER_KEY, "date(ordered_at) day", "1 AS ordered"
    )
    rfq_events = erp.rfq.selectExpr(
        *_PART_CUSTOMER_KEY, "date(received_at) AS day", "0 AS ordered"
    )
    daily_activity = (
        union_all([order_events, rfq_events])
        .dropna()
        .groupBy(*_PART_CUSTOMER_KEY, "day")
        .agg(*exprs("max(ordered) AS ordered", "1 - min(ordered) AS asked"))
    )
    # Within each part and customer, sort RFQ lines before same-day events to avoid leakage.
    timeline = over_groups(
        rfq_lines.withColumn("day", F.to_date("received_at")).unionByName(
            daily_activity, allowMissingColumns=True
        ),
        _PART_CUSTOMER_KEY,
        ["day", F.asc_nulls_last("line_no")],
        orders_before=running_sum("coalesce(ordered, 0)"),
        requests_before=running_sum("coalesce(asked, 0)"),
        last_ordered=last_before("if(ordered = 1, day, NULL)"),
    )
    master_parts = erp.items.selectExpr("part_number", "true AS in_master").distinct()
    line_counts = erp.rfq.groupBy("quote_no").agg(F.expr("count(*) AS quote_lines"))
    enriched = skew_join(
        timeline.filter("line_no IS NOT NULL"), master_parts, ["part_number"]
    )
    enriched = skew_join(
        enriched, _compute_customer_activity(erp), ["customer_no", "day"]
    )
    enriched = skew_join(enriched, line_counts, ["quote_no"]).fillna({"quote_lines": 1})
    features = array_to_vector(F.array(*exprs(*_FEATURES)))
    return enriched.select(*rfq_lines.columns, features.alias("features"))


def score(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with the ``win_probability`` predicted by the model in ``model_dir``."""
    scored = LogisticRegressionModel.load(
        join_path(model_dir, _CLASSIFIER_DIR)
    ).transform(features_df)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *features_df.columns, probability.alias("win_probability")
    ).drop("features")


def train(
    erp: Erp,
    model_dir: str,
    learn_before: datetime = datetime(2024, 10, 1),
    score_from: datetime = datetime(2025, 1, 1),
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on lines before ``learn_before``, save the model, and score from ``score_from`` on.

    ``won`` is null for lines whose conversion window is still open at ``as_of``.
    """
    conversion_window = timedelta(days=CONVERSION_DAYS + 1)
    if learn_before + conversion_window > score_from:
        raise ValueError(
            "The outcomes to learn from must be settled before scoring begins"
        )
    received_at = F.col("received_at")
    rfq_lines = erp.require("rfq", "inmast", "somast", "soitem").rfq.select(
        "line_no", "quote_no", *_PART_CUSTOMER_KEY, "received_at", "quantity"
    )
    features_df = materialize(with_features(erp, with_quote_conversion(erp, rfq_lines)))
    train_df = features_df.filter(
        received_at < timestamp_ntz_literal(learn_before)
    ).withColumnRenamed("won", "label")
    classifier = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight")
    model = classifier.fit(fitting.add_prior_examples(train_df, len(_FEATURES)))
    fitting.save_model(erp.spark, model, join_path(model_dir, _CLASSIFIER_DIR))

    final_outcome = F.when(
        received_at < timestamp_ntz_literal(as_of - conversion_window), F.col("won")
    )
    scored = score(
        features_df.filter(received_at >= timestamp_ntz_literal(score_from)), model_dir
    ).select("line_no", "win_probability", final_outcome.alias("won"))
    fitting.report_evaluation(erp.spark, model_dir, evaluate_ranking(scored))
    return scored


def evaluate_ranking(scored: DataFrame) -> dict[str, float | None]:
    """Return the counts of won and lost lines and the ROC AUC.

    Probabilities are rounded to three decimals, so at most 1,001 rows are collected to the driver.
    """
    buckets = scored.groupBy(F.expr("round(win_probability, 3) AS step")).agg(
        *exprs("count_if(won) AS won", "count_if(NOT won) AS lost")
    )
    won = lost = concordant_pairs = 0
    for bucket in sorted(buckets.collect()):
        concordant_pairs += bucket.won * (lost + bucket.lost / 2)
        won, lost = won + bucket.won, lost + bucket.lost
    return {
        "won": won,
        "lost": lost,
        "roc_area": concordant_pairs / (won * lost) if won * lost else None,
    }


def quote_win_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win probability of each RFQ line in ``data_dir`` in the default scoring period."""
    return train(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "quote-win-model")
    )


def _compute_customer_activity(erp: Erp) -> DataFrame:
    """Count prior days with an order per customer and day. The window has one row per day."""
    order_events = erp.orders.selectExpr(
        "customer_no", "date(ordered_at) AS day", "1 AS ordered"
    )
    rfq_events = erp.rfq.selectExpr(
        "customer_no", "date(received_at) AS day", "0 AS ordered"
    )
    running_total = "sum(ordered) OVER (PARTITION BY customer_no ORDER BY day)"
    return (
        union_all([order_events, rfq_events])
        .dropna()
        .groupBy("customer_no", "day")
        .agg(F.expr("max(ordered) AS ordered"))
        .selectExpr(
            "customer_no", "day", f"{running_total} - ordered AS customer_orders_before"
        )
    )
