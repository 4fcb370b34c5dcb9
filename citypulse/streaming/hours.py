"""Closed-hour streaming: emit each clock hour once, after it closes.

An hour ``h`` closes when some arriving row has ``ingest_ts >= h + 1 h + L``
(``L`` the allowed lateness); a ping of hour ``h`` counts only if it arrived
before that, ``ingest_ts < h + 1 h + L``.  Both rules depend on arrival time,
not event time, so the result does not depend on how arrivals are cut into
micro-batches.

Each micro-batch (``foreachBatch``) is idempotent under replay after a
restart from the checkpoint:

1. its counted pings go to a staging table partitioned by ``(hour,
   batch_id)``, pings that came after their hour closed to a table of late ones,
   the hours it touched and the largest ``ingest_ts`` so far to two
   small per-batch tables (all replaced on replay);
2. hours that are now closed and not yet emitted are found from the small
   hours table, their staged pings are read by partition pruning (never the
   whole staging table), and their results are written to the output
   partitioned by hour (dynamic partition overwrite, so a replay rewrites the
   same partitions).

:func:`repair_late_hours` later computes the hours of late pings again.

The staging table plays the part of operator state, kept in durable storage
rather than executor memory: an open hour's pings are bounded by the hour.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citypulse.operators.cleaning import hour_of, usable_pings
from citypulse.sources.documents import write_results
from citypulse.sources.files import exists, is_folder
from citypulse.sources.tables import SCHEMAS, table_path
from citypulse.session import scratch_table

DEFAULT_LATENESS_S = 600
STAGED_SCHEMA = T.StructType(
    [*SCHEMAS["pings"].fields, T.StructField("hour", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())]
)


def table_stream(spark: SparkSession, tables: str, name: str = "pings") -> DataFrame:
    """A ping table as a stream, whether it is one Parquet file or a folder of them."""
    path = table_path(tables, name)
    if is_folder(spark, path):
        return ping_stream(spark, path)
    return ping_stream(spark, tables, f"{name}.parquet")


def land_arrivals(pings: DataFrame, folder: str, after: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Add the pings that arrived after ``after``, up to and including ``until``, to the feed in
    ``folder``, as a gateway would deliver them, and return that feed as a stream."""
    if after is not None:
        pings = pings.where(F.col("ingest_ts") > F.lit(after))
    if until is not None:
        pings = pings.where(F.col("ingest_ts") <= F.lit(until))
    pings.write.mode("append").parquet(folder)
    return ping_stream(pings.sparkSession, folder)


def ping_stream(
    spark: SparkSession, folder: str, name_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The ping feed as a stream of Parquet files arriving in ``folder``
    (only names matching ``name_glob`` when given)."""
    reader = spark.readStream.schema(SCHEMAS["pings"])
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def closed_hours_job(
    stream: DataFrame,
    work_dir: str,
    compute: Callable[[DataFrame], DataFrame],
    lateness_s: int = DEFAULT_LATENESS_S,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the closed-hour job.  ``compute`` maps the counted pings of some
    closed hours to result rows carrying an ``hour`` column; results land in
    ``<work_dir>/output`` partitioned by ``hour``."""
    spark = stream.sparkSession
    staged_path = f"{work_dir}/staged"
    progress_path = f"{work_dir}/progress"
    hours_path = f"{work_dir}/hours"
    output_path = f"{work_dir}/output"
    emitted_path = f"{work_dir}/emitted"
    lateness = int(lateness_s)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hour = hour_of("ts")
        close = F.timestamp_add("SECOND", F.lit(3600 + lateness), hour)
        late = usable_pings(batch).where(F.col("ingest_ts") >= close).withColumn("hour", hour)
        late.write.mode("overwrite").parquet(f"{work_dir}/late/batch_id={batch_id}")
        # The latest arrival is noted while the pings are stored, not by reading the batch once more.
        arrived = Observation()
        counted = (
            batch.observe(arrived, F.max("ingest_ts").cast("string").alias("latest"))
            .where(F.col("ts").isNotNull() & (F.col("ingest_ts") < close))
            .withColumn("hour", hour)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "hour", "batch_id"
        ).parquet(staged_path)
        latest = spark.range(1).select(F.lit(arrived.get.get("latest")).cast("timestamp_ntz").alias("max_ingest"))
        if batch_id:
            latest = latest.union(spark.read.parquet(f"{progress_path}/batch_id={batch_id - 1}")).agg(F.max("max_ingest").alias("max_ingest"))
        latest.write.mode("overwrite").parquet(f"{progress_path}/batch_id={batch_id}")
        staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_path)
        # Both are partition columns, so this reads no pings.
        staged_hours = staged.where(F.col("batch_id") == batch_id).select("hour").distinct()
        staged_hours.write.mode("overwrite").parquet(f"{hours_path}/batch_id={batch_id}")

        clock = spark.read.parquet(f"{progress_path}/batch_id={batch_id}").first()[0]
        if clock is None:
            return
        seen = spark.read.schema("hour timestamp_ntz").parquet(f"{hours_path}/batch_id=*")
        closed = seen.distinct().where(F.timestamp_add("SECOND", F.lit(3600 + lateness), F.col("hour")) <= F.lit(clock))
        if exists(spark, emitted_path):
            closed = closed.join(spark.read.parquet(emitted_path), "hour", "left_anti")
        # One row per clock hour: bounded by the time span of the feed.
        new_hours = [r["hour"] for r in closed.collect()]
        if not new_hours:
            return
        ready = staged.where(F.col("hour").isin(new_hours)).drop("hour", "batch_id")
        result = compute(ready)
        result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(
            output_path
        )
        spark.createDataFrame([(h,) for h in new_hours], "hour timestamp_ntz").write.mode("append").parquet(
            emitted_path
        )

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint or f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def repair_late_hours(spark: SparkSession, work_dir: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compute the stored hours with late pings again from all their pings, and return every hour
    that ever had a late one.

    Only these hours' results are replaced.  The late pings seen are noted once the
    results are stored, so a repair without new ones changes nothing."""
    late_schema = T.StructType([*SCHEMAS["pings"].fields, *STAGED_SCHEMA.fields[-2:]])
    late = spark.read.schema(late_schema).parquet(f"{work_dir}/late")
    fresh = late
    if exists(spark, f"{work_dir}/repaired"):
        done = spark.read.schema("batch_id long").parquet(f"{work_dir}/repaired")
        fresh = late.join(F.broadcast(done.distinct()), "batch_id", "left_anti")
    # One row per clock hour, and one per micro-batch.
    hours = [r["hour"] for r in fresh.select("hour").distinct().collect()]
    if hours:
        batches = scratch_table(fresh.select("batch_id").distinct(), "repaired-batches")
        every = late
        if exists(spark, f"{work_dir}/staged"):
            every = spark.read.schema(STAGED_SCHEMA).parquet(f"{work_dir}/staged").unionByName(late)
        result = compute(every.where(F.col("hour").isin(hours)).drop("hour", "batch_id"))
        write_results(result, f"{work_dir}/output", ["hour"])
        batches.write.mode("append").parquet(f"{work_dir}/repaired")
    return late.select("hour").distinct()


def upsert_job(
    stream: DataFrame,
    table_path: str,
    dedupe: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    date_col: str = "ping_date",
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert a stream into a table partitioned by ping date: each batch is
    merged with the stored partitions it touches (``dedupe`` picks the winner
    of each key) and those partitions are replaced.  The merged rows are
    checkpointed first, cutting their lineage from the partitions about to be
    overwritten; a replayed batch merges to the same rows."""
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = dedupe(batch).withColumn(date_col, F.to_date("ts")).persist()
        # One row per calendar day in the batch: a filter on the partition
        # column, so only those days' stored files are read.
        dates = [r[0] for r in fresh.select(date_col).distinct().collect()]
        if exists(spark, table_path):
            stored = spark.read.parquet(table_path).where(F.col(date_col).isin(dates))
            merged = dedupe(stored.drop(date_col).unionByName(fresh.drop(date_col))).withColumn(
                date_col, F.to_date("ts")
            )
        else:
            merged = fresh
        merged = merged.checkpoint()
        # Each task writes its own files per date (no shuffle that would put a
        # whole day into one task).
        merged.sortWithinPartitions(date_col).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(date_col).parquet(table_path)
        fresh.unpersist()

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
