"""Transaction anomaly scoring for compliance.

Each transaction is compared with the *other* transactions on its policy. Policies with few
transactions are smoothed towards plan-level statistics. Each score is a surprisal in nats, so the
scores are additive. All comparisons use leave-one-out statistics, computed by subtracting the
transaction's own contribution from the group sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    asinh,
    coalesce,
    col,
    count_if,
    datediff,
    element_at,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    transform,
    try_divide,
)

from fundloom.functions.rules import fund_number
from fundloom.model import facts
from fundloom.model.fields import field
from fundloom.operators.joins import lookup_join
from fundloom.sources.archive import read_transactions
from fundloom.workspace import stage

_GROUP_KEYS = {"plan": "plan_code", "policy": "policy_number"}

# Weight of the plan-level prior, as an equivalent number of policy transactions.
_PLAN_WEIGHT = 2.0

# Metrics are log-scaled. This floor on the spread keeps small differences from looking anomalous.
_MIN_SPREAD = {"amount": 0.1, "timing": 0.5}

# Score deviations with a Student's t-distribution because real transactions are heavy-tailed.
_DEGREES_OF_FREEDOM = 8

FUNDS = field(
    "funds",
    "Fund.code",
    rule=lambda codes: array_distinct(transform(codes, fund_number)),
)


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction that has a policy number for amount, backdating and fund anomalies."""
    transactions = read_transactions(
        spark,
        data_dir,
        facts.POLICY_NUMBER,
        facts.PLAN_CODE.or_else(""),
        facts.PROCESSED_DAY,
        facts.EFFECTIVE_DAY,
        facts.GROSS,
        FUNDS,
    )
    return score_transactions(stage(transactions.dropna(subset="policy_number")))


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Return the three anomaly scores, their sum and ``main_reason``. Null inputs score 0."""
    days_backdated = datediff("processed_day", "effective_day")
    metrics_df = transactions.drop("funds").withColumns(
        {"amount": log1p(F.abs("gross")), "timing": asinh(days_backdated)}
    )
    joined_df = metrics_df
    for group, key in _GROUP_KEYS.items():
        keys = [key, "trx_code"]
        joined_df = lookup_join(
            joined_df, _compute_moments(metrics_df, keys, group), keys
        )

    scores = {name: _deviation_anomaly_score(name) for name in _MIN_SPREAD} | {
        "fund": col("fund")
    }
    scored_df = joined_df.join(
        _score_fund_anomalies(transactions), "trx_num", "left"
    ).select(
        "trx_num",
        "policy_number",
        "plan_code",
        "trx_code",
        "gross",
        *(
            coalesce(score, lit(0.0)).alias(f"{name}_score")
            for name, score in scores.items()
        ),
    )
    score_cols = [col(f"{name}_score") for name in scores]
    max_position = array_position(array(*score_cols), greatest(*score_cols)).cast("int")
    return scored_df.withColumns(
        {
            "score": sum(score_cols),
            "main_reason": element_at(lit(list(scores)), max_position),
        }
    )


def _compute_moments(
    metrics_df: DataFrame, keys: Sequence[str], group: str
) -> DataFrame:
    """Aggregate the count, sum and sum of squares of each metric by key."""
    return metrics_df.groupBy(*keys).agg(
        *(
            array(F.count(name), F.sum(name), F.sum(col(name) ** 2)).alias(
                f"{group}_{name}"
            )
            for name in _MIN_SPREAD
        )
    )


def _deviation_anomaly_score(metric: str) -> Column:
    value = col(metric)
    policy_moments, plan_moments = (
        [col(f"{group}_{metric}")[power] - value**power for power in range(3)]
        for group in ("policy", "plan")
    )
    prior_scale = coalesce(try_divide(lit(_PLAN_WEIGHT), plan_moments[0]), lit(0.0))
    count, total, sum_squares = (
        moment + prior_scale * prior
        for moment, prior in zip(policy_moments, plan_moments)
    )
    mean = try_divide(total, count)
    variance = try_divide(sum_squares, count) - mean**2 + _MIN_SPREAD[metric] ** 2
    scaled_sq_deviation = (value - mean) ** 2 / (variance * _DEGREES_OF_FREEDOM)
    return (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(scaled_sq_deviation)


def _score_fund_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction's highest fund surprisal, given the policy's other transactions."""
    funds_df = transactions.select(
        "trx_num",
        "plan_code",
        "policy_number",
        posexplode("funds").alias("position", "fund"),
    )
    transaction_count = count_if(col("position") == 0)
    joined_df = funds_df
    for group, key in _GROUP_KEYS.items():
        usage_df = funds_df.groupBy(key, "fund").agg(
            (F.count("*") - 1).alias(f"{group}_using")
        )
        totals_df = funds_df.groupBy(key).agg(
            (transaction_count - 1).alias(f"{group}_all")
        )
        joined_df = lookup_join(
            joined_df, lookup_join(usage_df, totals_df, [key]), [key, "fund"]
        )

    plan_prior = (col("plan_using") + 1) / (col("plan_all") + 2)
    smoothed_count = col("policy_using") + _PLAN_WEIGHT * plan_prior
    probability = smoothed_count / (col("policy_all") + _PLAN_WEIGHT)
    return joined_df.groupBy("trx_num").agg(F.max(-log(probability)).alias("fund"))
