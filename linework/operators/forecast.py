"""Forecasts of daily totals from each key's level and the week's rhythm."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_forecast(daily: DataFrame, key: str, day: str, value: str, first: date, last: date) -> DataFrame:
    """``(key, day, predicted)`` for every key of ``daily`` and day from ``first`` to ``last``.

    A key's level is the median of its daily values.  What a weekday adds or takes is the median, over all
    keys, of the value in parts of the key's level, so keys with few days share the rhythm of the others;
    medians keep repeated and late reports from moving either.  Forecasts are never negative.
    """
    weekday = F.weekday(day).alias("weekday")
    levels = daily.groupBy(key).agg(F.median(value).alias("level"))
    parts = daily.join(levels, key).where("level > 0").groupBy(weekday).agg(
        F.percentile_approx(F.col(value) / F.col("level"), 0.5, 10_000).alias("part"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias(day)
    calendar = levels.select(key, "level", days).withColumn("weekday", weekday)
    return calendar.join(F.broadcast(parts), "weekday", "left").select(  # seven rows
        key, day, F.greatest(F.col("level") * F.coalesce("part", F.lit(1.0)), F.lit(0.0)).alias("predicted"))
