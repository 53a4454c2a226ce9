"""Next-day demand forecasting by category and hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    greatest,
    hour,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from tillflow.functions.aggregates import sum_or_zero
from tillflow.functions.text import is_non_empty
from tillflow.functions.times import recency_weight
from tillflow.operators.evaluation import materialize_with_metrics
from tillflow.plans.purchase_views import filter_valid_time
from tillflow.sources.tables import Tables

_HOURS = 24
_COUNTS = ("actual", "previous_day", "recent")


def forecast_hourly_demand(
    purchases: DataFrame, day: date, half_life_days: float = 14.0
) -> DataFrame:
    """Compute the ``forecast`` for each hour of ``day`` and each previously sold category, using only earlier days.

    ``actual`` and ``previous_day`` are included for evaluation.

    A naive previous-day forecast tracks the demand level but reproduces its noise. To get a smoothed baseline,
    the previous day's total is allocated by historical category and hour shares, weighted by exponential decay
    with a half-life of ``half_life_days``. The forecast is the Gamma-Poisson posterior mean, which shrinks each
    previous-day count towards the baseline: the more overdispersed the counts are, the more weight they get.
    """
    hourly_df = _hourly_counts(purchases, day, half_life_days)
    by_category = Window.partitionBy("product_category")
    by_hour = Window.partitionBy("hour_of_day")
    # Every category has a row for every hour, so summing category totals within an hour gives the grand totals.
    totals_df = hourly_df.withColumns(
        {f"category_{name}": F.sum(name).over(by_category) for name in _COUNTS}
    )
    recent_total = greatest(F.sum("category_recent").over(by_hour), lit(1))
    share = (col("category_recent") / recent_total) * (
        F.sum("recent").over(by_hour) / recent_total
    )

    previous_day = col("previous_day")
    baseline = col("smooth")
    baseline_df, metrics = materialize_with_metrics(
        totals_df.withColumn(
            "smooth", F.sum("category_previous_day").over(by_hour) * share
        ),
        beyond_chance=sum_or_zero((previous_day - baseline) ** 2 - previous_day),
        scale=sum_or_zero(baseline**2),
    )
    dispersion = max(metrics["beyond_chance"], 0.0) / (metrics["scale"] or 1.0)
    observed_weight = dispersion * baseline / (1 + dispersion * baseline)
    # Round to hide floating-point differences caused by summation order.
    forecast = F.round(
        observed_weight * previous_day + (1 - observed_weight) * baseline, 6
    ).alias("forecast")
    return baseline_df.select(
        "product_category", "hour_of_day", forecast, "actual", "previous_day"
    )


def _hourly_counts(purchases: DataFrame, day: date, half_life_days: float) -> DataFrame:
    """Count purchases on and before ``day`` by hour for each previously sold category, zero-filling missing hours."""
    age_days = datediff(lit(day), "event_time")
    counts = (
        filter_valid_time(purchases.filter(is_non_empty("product_category")))
        .filter(age_days >= 0)
        .groupBy("product_category", hour("event_time").alias("hour"))
        .agg(
            count_if(age_days == 0).alias("actual"),
            count_if(age_days == 1).alias("previous_day"),
            F.sum(recency_weight(age_days, half_life_days)).alias("recent"),
            bool_or(age_days > 0).alias("sold_before"),
        )
    )
    counts_by_hour = map_from_entries(collect_list(struct("hour", struct(*_COUNTS))))
    return (
        counts.groupBy("product_category")
        .agg(counts_by_hour.alias("hours"), bool_or("sold_before").alias("sold_before"))
        .filter("sold_before")
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(_HOURS - 1))))
        .withColumn("counts", try_element_at("hours", "hour_of_day"))
        .select("product_category", "hour_of_day", "counts.*")
        .fillna(0)
    )


def run_forecast_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2020, 3, 13),
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast a day's purchases per category and hour from the preceding days."""
    return forecast_hourly_demand(
        Tables(spark, data_dir).purchases, day, half_life_days
    )
