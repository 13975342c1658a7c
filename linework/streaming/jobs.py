"""Structured Streaming jobs over arriving files: running totals, enrichment and on-time daily totals.

Every job reads a file stream (new files in a folder), keeps its state in a checkpoint folder and
writes to a sink that tolerates replays, so it can be stopped and restarted at any point with no row
lost or counted twice:

* running totals (:func:`run_weekday_totals`, :func:`run_tag_counts`): a streaming aggregate in
  ``update`` mode; each micro-batch's changed groups replace theirs in a versioned table, and the
  table records the batch it has applied last, so a replayed batch is skipped;
* enrichment (:func:`run_lookup_join`): a stream-static join into a Parquet file sink, whose commit
  log makes each batch's files appear exactly once;
* on-time daily totals (:func:`run_daily_totals_on_time`): late rows go to their own file sink;
  on-time rows are summed per (base, day) and added to a versioned table, where a day becomes final once
  arrivals pass its allowance.

The jobs run with ``availableNow``: each call processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_label, lenient_date
from ..operators import joins, tags
from ..operators.upserts import VersionedTable


def replace_by_key(table: VersionedTable, rows: DataFrame, keys, batch_id: str) -> None:
    """Replace the stored rows of the keys in ``rows`` (insert new keys); skip a batch applied last.

    A restarted stream repeats its last batch at most, so only that batch's id is kept.
    """
    if batch_id in table.applied():
        return
    current = table.read()
    merged = rows if current is None else current.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
    table.commit(merged, {batch_id})


def _upsert_sink(table_root: str, keys):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_root)
        batch.persist()  # used twice below; its state must be updated once
        try:
            replace_by_key(table, batch, keys, f"batch-{batch_id}")
        finally:
            batch.unpersist()
    return sink


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_weekday_totals(spark: SparkSession, source: str, schema, checkpoint: str, table_root: str) -> None:
    """Running trips and vehicles per base and weekday label over report files in ``source``."""
    stream = spark.readStream.schema(schema).parquet(source)
    totals = (stream.select("base", day_label("day").alias("day_label"), "trips", "vehicles")
              .groupBy("base", "day_label").agg(F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles")))
    _run(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_upsert_sink(table_root, ["base", "day_label"])))


def run_tag_counts(spark: SparkSession, source: str, schema, checkpoint: str, table_root: str,
                   col: str = "genres") -> None:
    """Running genre tag counts over catalog files in ``source``."""
    stream = spark.readStream.schema(schema).parquet(source)
    counts = tags.tag_counts(stream, col)
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_upsert_sink(table_root, ["tag"])))


def run_lookup_join(spark: SparkSession, source: str, schema, lookup: DataFrame, checkpoint: str,
                    sink: str) -> None:
    """Append each arriving fact row joined with the static lookup relation to a Parquet sink.

    Keys that hold at least 1 % of the rows in ``source`` are spread over several tasks.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    heavy = joins.heavy_key_values(spark.read.schema(schema).parquet(source))
    joined = joins.salted_lookup_join(stream, lookup, heavy)
    _run(joined.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
         .option("path", sink))


#: A report is on time if it arrives before its service day plus this many days, at midnight.
ALLOWANCE_DAYS = 8

def _daily_totals_sink(table_root: str):
    """Adds each micro-batch's sums to the stored days; a day is final once reports arrive past its allowance."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_root)
        if f"batch-{batch_id}" in table.applied():
            return
        sums = batch.groupBy("base", "service_date").agg(
            F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"), F.count(F.lit(1)).alias("n_reports"),
            F.lit(False).alias("final"), F.max("received_at").alias("newest")).persist()
        try:
            newest = sums.agg(F.max("newest").alias("newest"))
            rows, stored = sums.drop("newest"), table.read()
            if stored is not None:
                rows = rows.unionByName(stored).groupBy("base", "service_date").agg(
                    *[F.sum(c).alias(c) for c in ("trips", "vehicles", "n_reports")], F.max("final").alias("final"))
            passed = F.coalesce(_deadline() <= F.col("newest"), F.lit(False))
            table.commit(rows.crossJoin(F.broadcast(newest)).withColumn("final", F.col("final") | passed).drop("newest"),
                         {f"batch-{batch_id}"})
        finally:
            sums.unpersist()
    return sink


def _deadline():
    return F.date_add("service_date", ALLOWANCE_DAYS).cast("timestamp_ntz")


def run_daily_totals_on_time(spark: SparkSession, source: str, schema, checkpoint: str,
                             table_root: str, late_sink: str) -> None:
    """Daily totals per base and service day over on-time reports; late reports set aside.

    The stream arrives in ``received_at`` order.  Each micro-batch is summed per base and day and added to the
    stored table, so a day costs one row there and nothing in the executors' memory between batches.  Its row is
    marked final once a report has arrived past the day's allowance: every report of that day still to come
    would be late.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    # Spark copies a plain column's expression into every filter on it; behind explode the day is read once a row.
    dated = (stream.withColumn("_day", lenient_date("day")).withColumn("service_date", F.explode(F.array("_day")))
             .drop("_day").where(F.col("service_date").isNotNull()))
    on_time = F.col("received_at") < _deadline()
    late = dated.where(~on_time).drop("service_date")
    late_q = (late.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint + "/late").option("path", late_sink))
    _run(late_q)
    _run(dated.where(on_time).writeStream.option("checkpointLocation", checkpoint + "/daily")
         .foreachBatch(_daily_totals_sink(table_root)))
