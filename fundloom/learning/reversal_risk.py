"""Predict transaction reversal risk to prioritize commission reviews."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit, log, lower, when

from fundloom.learning.holdout import split_train_test
from fundloom.model import facts
from fundloom.operators.joins import lookup_join
from fundloom.sources.archive import read_transactions
from fundloom.workspace import output_folder, stage

FEATURES = ("trx_code", "payment_type", "destination", "size_band", "backdating")


def reversal_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a reversal risk model, then return the test set with ``risk`` scores."""
    transactions_df = read_transactions(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.PROCESSED_DAY,
        facts.EFFECTIVE_DAY,
        facts.IS_REVERSAL,
        facts.GROSS,
        facts.PAYMENT_TYPE,
        facts.DESTINATION,
    )
    valid_df = transactions_df.dropna(subset=["policy_number", "effective_day"]).filter(
        "gross != 0"
    )
    train_df, test_df = split_train_test(add_features(label_reversals(stage(valid_df))))
    model = fit_risk_model(train_df)
    model.save(f"{output_folder(spark, 'reversal_risk_model', output_dir)}/model")
    return score_risk(model, test_df).select("trx_num", "reversed", "risk")


def label_reversals(transactions_df: DataFrame) -> DataFrame:
    """Return non-reversal transactions, flagged as ``reversed`` if a matching reversal exists."""
    join_keys = ["policy_number", "trx_code", "effective_day"]
    reversals_df = (
        transactions_df.filter("is_reversal")
        .select(*join_keys, (-col("gross")).alias("gross"), lit(True).alias("reversed"))
        .distinct()
    )
    originals_df = transactions_df.filter(~col("is_reversal"))
    return lookup_join(originals_df, reversals_df, [*join_keys, "gross"]).fillna(
        {"reversed": False}
    )


def add_features(df: DataFrame) -> DataFrame:
    """Add the model's features, all categorical and derived only from each row's own event."""
    days_backdated = datediff("processed_day", "effective_day")
    backdating = (
        when(days_backdated <= 0, "none")
        .when(days_backdated <= 7, "days")
        .when(days_backdated <= 31, "weeks")
        .when(days_backdated > 31, "months")
    )
    # Bucket amounts on a base-3 log scale.
    size_band = floor(log(3.0, F.abs("gross"))).cast("string")
    return df.withColumns(
        {
            "payment_type": lower("payment_type"),
            "size_band": size_band,
            "backdating": backdating,
        }
    )


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on distinct feature and label combinations, weighted by count.

    This is equivalent to fitting on individual rows, but only the aggregation grows with the data.
    """
    counts_df = train_df.groupBy(
        *FEATURES, col("reversed").cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    # A pseudocount of 0.5 per class keeps the fit well-defined when a class has no samples.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(weightCol="weight", regParam=2e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        counts_df.unionByName(prior_df, allowMissingColumns=True)
    )


def score_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the predicted reversal probability as ``risk``. Requires the feature columns."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features_df).select(*features_df.columns, risk.alias("risk"))
