"""Cluster parts by cost structure: labor, material, subcontracting and so on.

Parts in the same cluster respond similarly to changes in wages, metal prices or lot sizes.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.money import COST_BUCKETS
from quotewright.plans import facts
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_dataset
from quotewright.sources.scratch import materialize_counted, scratch_path

SHARE_COLUMNS = tuple(f"{bucket}_share" for bucket in COST_BUCKETS)


def compute_cost_shares(erp: Erp) -> DataFrame:
    """Compute each bucket's share of a part's total cost. Parts with a net credit are excluded."""
    return (
        facts.get_costed_jobs(erp)
        .groupBy("part_number")
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in (*COST_BUCKETS, "total_cost"))
            )
        )
        .filter(f"least({', '.join(COST_BUCKETS)}) >= 0 AND total_cost > 0")
        .selectExpr(
            "part_number",
            *(f"double({b}) / total_cost AS {b}_share" for b in COST_BUCKETS),
        )
    )


def train(erp: Erp, model_dir: str, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Assign each part a k-means ``cluster`` and write the profiles to ``<model_dir>/clusters``."""
    shares_df, num_parts = materialize_counted(compute_cost_shares(erp))
    features_df = shares_df.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    if num_parts:
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster"
        ).fit(features_df)
        clustered_df = model.transform(features_df).drop("features")
    else:
        clustered_df = shares_df.withColumn("cluster", F.lit(0))
    profiles_df = clustered_df.groupBy("cluster").agg(
        *exprs(
            "count(*) AS parts",
            *(f"avg({share}) AS {share}" for share in SHARE_COLUMNS),
        )
    )
    write_dataset(profiles_df, join_path(model_dir, "clusters"))
    return clustered_df


def cost_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the parts in ``data_dir`` into four clusters by cost structure."""
    return train(Erp.from_folder(spark, data_dir), scratch_path(spark, "cost-clusters"))
