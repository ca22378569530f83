"""Daily revenue forecasts from a linear trend and day-of-week seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    lit,
    sequence,
    sqrt,
    weekday,
    when,
)

from cupel.functions.values import finite, sum_or_zero
from cupel.plans.gold import order_day
from cupel.schemas import ORDER_STATUSES
from cupel.sources.datasets import load

TRAINING_PERIOD = (date(2024, 1, 1), date(2024, 2, 29))


def forecast_revenue(
    orders: DataFrame,
    statuses: Sequence[str],
    first_day: date,
    last_day: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each status's daily revenue by fitting one intercept per weekday and a shared slope.

    The least-squares fit has a closed form: the slope is estimated from values centred on their
    weekday means. Orders are aggregated once, and later steps use one row per status and day.
    """
    if (last_day - first_day).days < 7:
        raise ValueError(
            "Telling a trend from the weekday pattern takes at least eight days"
        )
    sales = (
        orders.filter(col("status").isin(*statuses))
        .select("status", order_day(), "amount")
        .filter(col("day").between(first_day, last_day))
    )
    all_days = sequence(lit(first_day), lit(last_day + timedelta(horizon_days)))
    date_spine = orders.sparkSession.tvf.explode(lit([*statuses])).toDF("status")
    date_spine = date_spine.withColumn("day", explode(all_days))
    is_training = col("day") <= last_day
    daily_revenue = (
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("status", "day")
        .agg(when(is_training, sum_or_zero(finite("amount"))).alias("revenue"))
    )

    def weekday_mean(value: Column) -> Column:
        return avg(when(is_training, value)).over(
            Window.partitionBy("status", weekday("day"))
        )

    def overall_mean(value: Column) -> Column:
        return avg(when(is_training, value)).over(Window.partitionBy("status"))

    day_index = datediff("day", lit(first_day))
    revenue = col("revenue")
    offset, level = col("offset"), col("level")
    slope = overall_mean(offset * (revenue - level)) / overall_mean(offset**2)
    residual = revenue - col("forecast_revenue")
    return (
        daily_revenue.withColumns(
            {
                "offset": day_index - weekday_mean(day_index),
                "level": weekday_mean(revenue),
            }
        )
        .withColumn("forecast_revenue", level + slope * offset)
        .withColumn("training_rmse", sqrt(overall_mean(residual**2)))
        .filter(~is_training)
        .select("status", "day", "forecast_revenue", "training_rmse")
    )


def gold_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily revenue per status from trend and day-of-week seasonality."""
    orders = load(spark, data_dir, "stored_orders")
    return forecast_revenue(orders, ORDER_STATUSES, *TRAINING_PERIOD)
