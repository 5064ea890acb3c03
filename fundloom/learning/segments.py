"""Segment policies by owner activity: premiums, withdrawals and transfers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from fundloom.functions import rules
from fundloom.model import facts
from fundloom.sinks.tables import write_table
from fundloom.sources.archive import read_transactions
from fundloom.workspace import output_folder, stage

SHARE_TRX_CODES = {
    "premium_share": rules.PREMIUMS,
    "withdrawal_share": rules.WITHDRAWALS,
    "transfer_share": rules.TRANSFERS,
}
NUM_SEGMENTS = 4
MIN_TRANSACTIONS = 3


def policy_activity_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster active policies by transaction mix and write the cluster centroids and sizes."""
    share_cols = [
        (count_if(col("trx_code").isin(*codes)) / count("*")).alias(name)
        for name, codes in SHARE_TRX_CODES.items()
    ]
    policies_df = stage(
        read_transactions(spark, data_dir, facts.POLICY_NUMBER)
        .dropna(subset="policy_number")
        .groupBy("policy_number")
        .agg(count("*").alias("transactions"), *share_cols)
        .filter(col("transactions") >= MIN_TRANSACTIONS)
    )
    segmented_df = assign_segments(policies_df)
    centroids_df = segmented_df.groupBy("segment").agg(
        count("*").alias("policies"),
        *(avg(name).alias(name) for name in SHARE_TRX_CODES),
    )
    write_table(
        centroids_df,
        f"{output_folder(spark, 'policy_activity_segments', output_dir)}/segments",
    )
    return segmented_df


def assign_segments(policies_df: DataFrame) -> DataFrame:
    """Add a ``segment`` column by running k-means on the transaction shares.

    Many policies have identical shares, so the model is fitted on distinct feature vectors
    weighted by policy count.
    """
    if policies_df.isEmpty():
        return policies_df.withColumn("segment", lit(0))
    features = array_to_vector(array(*SHARE_TRX_CODES))
    weighted_df = (
        policies_df.groupBy(*SHARE_TRX_CODES).count().withColumn("mix", features)
    )
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        featuresCol="mix",
        weightCol="count",
        predictionCol="segment",
        seed=1,
    )
    return (
        kmeans.fit(weighted_df)
        .transform(policies_df.withColumn("mix", features))
        .drop("mix")
    )
