"""States as they were known on given days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_as_of(rows: DataFrame, key: str, time: str, days: list[date], day_name: str = "day") -> DataFrame:
    """For each of ``days`` and each key seen by its end, the key's latest row up to then.

    Rows are first cut down to the latest of each key between two neighbouring days, by a partial aggregate;
    such a row then stands for its day and those after it, until the key's next row.  So a key has no more
    rows in the shuffle than there are days, however often it was seen.
    """
    all_days = F.array(*[F.lit(d) for d in sorted(set(days))])
    reached = F.get(F.filter(all_days, lambda d: d >= F.to_date(time)), F.lit(0))
    latest = rows.withColumn("_from", reached).where("_from is not null").groupBy(key, "_from") \
        .agg(F.max_by(F.struct(*rows.columns), time).alias("_row"))
    until = F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    spread = latest.withColumn("_until", until).withColumn(day_name, F.explode(F.filter(
        all_days, lambda d: (d >= F.col("_from")) & (F.col("_until").isNull() | (d < F.col("_until"))))))
    return spread.select(day_name, "_row.*")
