"""Forecast the subscriber count per zone and half-hour slot for the next week."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    weekday,
    when,
)

from dwellmap.feeds.archive import LAST_WEEK_START, Archive
from dwellmap.functions.clock import explode_slots, is_weekend
from dwellmap.functions.geometry import to_zone
from dwellmap.models.linear import linear_score
from dwellmap.operators.presence import locate_signals, with_day_and_slot
from dwellmap.sources.scratch import checkpoint_df

PAST_WEEKS = 3

_SERIES_KEY = ("zx", "zy", "slot")


def _date_bounds(cutoff: date, weeks: int) -> tuple[date, date]:
    """Return the first training day and the last forecast day."""
    return cutoff - timedelta(weeks=weeks), cutoff + timedelta(days=6)


def _zone_loads(
    located: DataFrame, first_day: date, cutoff: date, last_day: date
) -> DataFrame:
    """Count ``actual`` subscribers per day and slot for zones seen before ``cutoff``, filling gaps with 0."""
    observed_loads = checkpoint_df(
        with_day_and_slot(located)
        .filter(col("day").between(first_day, last_day))
        .groupBy(to_zone("x").alias("zx"), to_zone("y").alias("zy"), "day", "slot")
        .agg(count_distinct("subscriber").alias("actual"))
    )
    return (
        observed_loads.filter(col("day") < cutoff)
        .select("zx", "zy")
        .distinct()
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .withColumn("slot", explode_slots())
        .join(observed_loads, [*_SERIES_KEY, "day"], "left")
        .fillna(0, ["actual"])
    )


def _leave_one_out_mean(*seasonal_keys: Column) -> Column:
    """Return the historical mean load per zone, slot and seasonal key, excluding the row's own week."""
    past_load = when(col("week") < 0, col("actual"))
    all_weeks = Window.partitionBy(*_SERIES_KEY, *seasonal_keys)
    same_week = Window.partitionBy(*_SERIES_KEY, *seasonal_keys, "week")
    total = F.sum(past_load).over(all_weeks) - coalesce(
        F.sum(past_load).over(same_week), lit(0)
    )
    return total / (count(past_load).over(all_weeks) - count(past_load).over(same_week))


def forecast_zones(
    located: DataFrame, cutoff: date, weeks: int = PAST_WEEKS
) -> DataFrame:
    """Forecast each zone's load for the week starting at ``cutoff``, training on the preceding ``weeks``.

    The features are three seasonal means: over all days, by weekday or weekend, and by day of the
    week. The first has the lowest variance and the last is the most specific. A linear regression
    learns their weights by predicting each training week from the other training weeks.
    """
    if weeks < 2:
        raise ValueError("at least two past weeks are needed")
    first_day, last_day = _date_bounds(cutoff, weeks)
    seasonal_means = array(
        _leave_one_out_mean(),
        _leave_one_out_mean(is_weekend("day")),
        _leave_one_out_mean(weekday("day")),
    )
    examples = checkpoint_df(
        _zone_loads(located, first_day, cutoff, last_day)
        .withColumn("week", floor(datediff("day", lit(cutoff)) / 7))
        .withColumn("means", seasonal_means)
    )
    forecast = lit(0.0)
    if not examples.isEmpty():
        train_df = examples.filter(col("week") < 0).withColumn(
            "features", array_to_vector("means")
        )
        model = LinearRegression(labelCol="actual", regParam=1e-3, solver="normal").fit(
            train_df
        )
        forecast = greatest(linear_score(model, "means"), forecast)
    test_df = examples.filter(col("week") == 0)
    return test_df.select(
        "zx", "zy", "day", "slot", "actual", forecast.alias("forecast")
    )


def zone_load_forecast(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = LAST_WEEK_START,
    signal_store: str | None = None,
) -> DataFrame:
    """Return the forecast and actual zone loads for one week of the archive."""
    archive = Archive(spark, tables_dir)
    signals = archive.signals_between(*_date_bounds(cutoff, PAST_WEEKS), signal_store)
    return forecast_zones(locate_signals(signals, archive.grid()), cutoff)
