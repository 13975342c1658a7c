"""Grouped aggregates: counts, sums, means, per-group best, least squares and exact products.

All of them are hash aggregates with a map-side partial step, so a hot group (one base with a tenth
of all rows) is pre-reduced inside every task and reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import WEEKDAY_LABELS, day_label


def sum_by(df: DataFrame, keys, measures) -> DataFrame:
    """Sum several measures per key in one pass (nulls ignored; null if all are null)."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def usable(c) -> Column:
    """A non-null, non-NaN number."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def mean_by(df: DataFrame, key: str, value: str, mean_name: str = "mean",
            count_name: str | None = None) -> DataFrame:
    """Plain mean of ``value`` per ``key``; null keys and null/NaN values are left out."""
    rows = df.where(F.col(key).isNotNull() & usable(value))
    aggs = [F.avg(value).alias(mean_name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return rows.groupBy(key).agg(*aggs)


def weekday_totals(df: DataFrame, entity: str = "base", day: str = "day",
                   measures=("trips", "vehicles"), raw_fallback: bool = False) -> DataFrame:
    """Sums of the measures per entity and weekday label of a month/day/year text.

    Unreadable days are labelled '0', or with ``raw_fallback`` keep their raw text as label.
    """
    labelled = df.select(entity, day_label(day, raw_fallback=raw_fallback).alias("day_label"), *measures)
    return sum_by(labelled, [entity, "day_label"], measures)


def argmax_weekday(totals: DataFrame, key: str = "base", value: str = "trips") -> DataFrame:
    """Per key, the weekday label with the largest total; ties go to the earlier weekday."""
    order_no = F.array_position(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.col("day_label"))
    rows = totals.where(F.col(value).isNotNull() & (order_no > 0))
    best = F.max_by(F.struct("day_label", value), F.struct(F.col(value), -order_no))
    return rows.groupBy(key).agg(best.alias("_b")).select(key, "_b.day_label", f"_b.{value}")


def least_squares_by(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Per key, the ordinary least-squares line ``y = intercept + slope * x``.

    Uses centred second moments (``var_pop``/``covar_pop``), which Spark merges stably across
    partitions; slope is null when x takes fewer than two distinct values.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("_cxy"),
        F.var_pop(F.col(x).cast("double")).alias("_vx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.min(x).alias("_minx"), F.max(x).alias("_maxx"))
    slope = F.when(F.col("_minx") != F.col("_maxx"), F.col("_cxy") / F.col("_vx"))
    return agg.select(key, "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def exact_products(df: DataFrame, keys, value: str = "v") -> DataFrame:
    """Per key: ``n_values`` and the exact product of the non-null integers, as a 38-digit decimal.

    ``product`` is null if it has more digits.  First pass (partial aggregates): counts, zeros, negatives
    and the sum of log2 magnitudes, which bounds the product.  Second pass: only for groups with
    no zero and a magnitude that can fit, the factors of magnitude 2 or more are multiplied exactly;
    there are at most 126 of them, so that small list is all any group ever holds.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("decimal(20,0)").alias("_v"))
    v = F.col("_v")
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(v == 0, 1)).alias("_zeros"),
        F.count(F.when(v < 0, 1)).alias("_neg"),
        F.coalesce(F.sum(F.when(v != 0, F.log2(F.abs(v.cast("double"))))), F.lit(0.0)).alias("_log2"))
    fits = (F.col("_zeros") == 0) & (F.col("_log2") < 126.5)  # 10 ** 38 is 2 ** 126.2
    big = (rows.where(F.abs(v) >= 2)
           .join(stats.where(fits).select(*keys), list(keys), "left_semi")
           .groupBy(*keys).agg(F.collect_list(F.abs(v)).alias("_factors")))
    one = F.lit(1).cast("decimal(38,0)")
    magnitude = F.aggregate(F.coalesce("_factors", F.array().cast("array<decimal(20,0)>")), one,
                            lambda acc, x: F.try_multiply(acc, x).cast("decimal(38,0)"))
    product = (F.when(F.col("_zeros") > 0, F.lit(0).cast("decimal(38,0)"))
               .when(fits, F.when(F.col("_neg") % 2 == 1, -magnitude).otherwise(magnitude)))
    return stats.join(big, list(keys), "left").select(*keys, "n_values", product.cast("decimal(38,0)").alias("product"))
