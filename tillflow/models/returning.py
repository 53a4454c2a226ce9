"""Predict the probability that each known client purchases again within a given horizon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tillflow.functions.aggregates import sum_or_zero
from tillflow.functions.times import recency_weight
from tillflow.operators.evaluation import materialize, materialize_with_metrics
from tillflow.plans.purchase_views import filter_valid_date, filter_has_client
from tillflow.sources.tables import Tables

# Prior coefficients (frequent buyers are more likely to return) and the strength of that prior.
_PRIOR_SLOPES = {"purchase_rate": 1.0, "active_rate": 0.0, "idleness": 0.0}
_PRIOR_EXAMPLES = 200

# Round to this many decimals so that floating-point summation order can't affect scores.
_FEATURE_DECIMALS = 3
_COEFFICIENT_DECIMALS = 6


def predict_returning_clients(
    purchases: DataFrame,
    as_of: date,
    horizon_days: int = 3,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Return each client seen before ``as_of`` with its ``probability`` of purchasing within ``horizon_days``.

    ``returned`` is the actual outcome, for evaluation. It does not leak into training: the model is a logistic
    regression fitted with a cutoff ``horizon_days`` earlier. Features use the full history; the activity rate
    weights each day by exponential decay with a half-life of ``half_life_days``.
    """
    by_client_day = filter_valid_date(filter_has_client(purchases)).groupBy(
        "client_ip", "purchase_date"
    )
    daily_counts = materialize(by_client_day.agg(count("*").alias("purchases")))
    training = _build_client_features(
        daily_counts, as_of - timedelta(days=horizon_days), horizon_days, half_life_days
    )
    probability = (1 / (1 + exp(-_fit_log_odds(training)))).alias("probability")
    clients = _build_client_features(daily_counts, as_of, horizon_days, half_life_days)
    return clients.select("client_ip", "earlier_purchases", "returned", probability)


def _build_client_features(
    daily_counts: DataFrame, as_of: date, horizon_days: int, half_life_days: float
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label for clients seen before ``as_of``.

    Features are normalized by the available days of history, so they are comparable across ``as_of`` dates.
    """
    age = datediff(lit(as_of), "purchase_date")
    weight = recency_weight(age, half_life_days)
    day_totals = (
        daily_counts.select("purchase_date")
        .distinct()
        .agg(count_if(age > 0), sum_or_zero(weight))
        .first()
    )
    history_days, weighted_days = (max(total, 1) for total in day_totals)
    earlier_purchases = sum_or_zero(when(age > 0, col("purchases")))
    idle_days = F.min(when(age > 0, age))
    features = {
        "purchase_rate": log1p(earlier_purchases / history_days),
        "active_rate": F.sum(weight) / weighted_days,
        "idleness": idle_days / (idle_days + weighted_days),
    }
    clients = daily_counts.groupBy("client_ip").agg(
        earlier_purchases.alias("earlier_purchases"),
        bool_or(age.between(1 - horizon_days, 0)).alias("returned"),
        *[
            F.round(value, _FEATURE_DECIMALS).alias(name)
            for name, value in features.items()
        ],
    )
    return clients.filter("earlier_purchases > 0")


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression and return the log-odds of returning as an expression over the features.

    Coefficients are regularized towards the prior with a fixed strength, so more data outweighs it. One
    pseudo-observation per class keeps the fit finite, even if the training set has a single class or is empty.
    Clients with identical features and label are aggregated into one weighted example.
    """
    observed = training.groupBy(
        *_PRIOR_SLOPES, col("returned").cast("long").alias("label")
    ).count()
    labels = training.sparkSession.range(2, numPartitions=1)
    pseudo_observations = labels.select(*[lit(0.0)] * len(_PRIOR_SLOPES), "id", lit(1))
    weighted, metrics = materialize_with_metrics(
        observed.union(pseudo_observations), clients=F.sum("count")
    )
    model_input = weighted.withColumns(
        {
            "features": array_to_vector(array(*_PRIOR_SLOPES)),
            "prior": _dot_product(_PRIOR_SLOPES),
        }
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        offsetCol="prior",
        regParam=_PRIOR_EXAMPLES / metrics["clients"],
    ).fit(model_input)
    adjustments = zip(_PRIOR_SLOPES.items(), model.coefficients.tolist(), strict=True)
    coefficients = {name: prior + delta for (name, prior), delta in adjustments}
    return _dot_product(coefficients) + round(model.intercept, _COEFFICIENT_DECIMALS)


def _dot_product(coefficients: dict[str, float]) -> Column:
    return sum(
        col(name) * round(coefficient, _COEFFICIENT_DECIMALS)
        for name, coefficient in coefficients.items()
    )


def run_predict_returning_clients(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2020, 3, 12),
    half_life_days: float = 28.0,
) -> DataFrame:
    """Score each known client by how likely it is to buy again in the next three days."""
    return predict_returning_clients(
        Tables(spark, data_dir).purchases, as_of, half_life_days=half_life_days
    )
