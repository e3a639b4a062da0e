"""Match each request to a prior request with a similar set of parts, so its quote can be reused."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.operators.earlier_sets import find_most_similar_prior
from quotewright.operators.joins import skew_join
from quotewright.plans.requests import lines_with_part
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize

# Minimum Jaccard similarity between two requests' part sets for them to match.
DEFAULT_SIMILARITY_THRESHOLD = 0.5


def prior_quotes(
    erp: Erp, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each request with its ``part_count`` and most similar prior request (null if none).

    A request's timestamp is that of its earliest line, and ties go to the latest prior request.
    Matching ignores customer, age, revisions, quantities and duplicate lines. ``shared_parts``,
    ``added_parts`` and ``dropped_parts`` are counts relative to the prior request.
    """
    requests = materialize(
        erp.rfq.groupBy("quote_no").agg(
            *exprs(
                "min(received_at) AS time",
                "count(DISTINCT nullif(part_number, '')) AS part_count",
            )
        )
    )
    parts = lines_with_part(erp.rfq).select("quote_no", "part_number").distinct()
    members = skew_join(
        parts, requests.filter("time IS NOT NULL"), ["quote_no"], "inner"
    ).selectExpr("quote_no AS id", "time", "part_number AS member")
    matches = find_most_similar_prior(members, threshold)
    return requests.join(matches, F.expr("quote_no = id"), "left").selectExpr(
        "quote_no",
        "part_count",
        "prior AS prior_quote_no",
        "shared AS shared_parts",
        "size - shared AS added_parts",
        "prior_size - shared AS dropped_parts",
    )


def prior_quotes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar prior request for each request in ``data_dir``."""
    return prior_quotes(Erp.from_folder(spark, data_dir))
