"""One ping table from all sources: the live feed, the keyed store and both kinds of
trajectory files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import ingest, store
from citypulse.operators.cleaning import dedupe_pings, ping_quality_report
from citypulse.session import scratch_folder, scratch_table
from citypulse.sources.documents import write_results
from citypulse.sources.tables import read_table, write_version

#: Sources from the most to the least trusted.
SOURCES = ("feed", "store", "files", "csv")


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per user and second that any source holds: ``(user_id, ts, lat, lon, source, n_sources)``.

    ``sources`` maps names, the most trusted first, to ``(user_id, ts, lat, lon)``.  The first source that holds a
    ping gives its position, the greatest latitude and then longitude if it has several."""
    names = list(sources)
    rows = [
        df.select("user_id", "ts", "lat", "lon", F.lit(-i).alias("rank"), F.lit(1 << i).alias("held"))
        for i, df in enumerate(sources.values())
    ]
    merged = reduce(DataFrame.unionByName, rows).groupBy("user_id", "ts").agg(
        F.max(F.struct("rank", "lat", "lon")).alias("best"), F.bit_count(F.bit_or("held")).cast("int").alias("n_sources")
    )
    source = F.array(*[F.lit(name) for name in names])[-F.col("best.rank")]
    return merged.select("user_id", "ts", "best.lat", "best.lon", source.alias("source"), "n_sources")


def merge_ping_sources(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Clean every source by its own rules and merge them.

    The merged table is stored in ``<out>/pings`` by ping date, and the rows that each source lost, by
    reason, in ``<out>/rejects``.  A rerun over the same sources leaves the table as it is."""
    target = out or scratch_folder(spark, "merged-pings")
    pings, lines = read_table(spark, tables, "pings"), read_table(spark, tables, "track_lines")
    csv_lines = read_table(spark, tables, "track_csv_lines")
    current = store.scan(read_table(spark, tables, "ping_cells")).withColumnRenamed("data", "value")
    stored = scratch_table(ingest.decode_payloads(current), "decoded-store")
    loaded = ingest.load_csv_lines(csv_lines).withColumnRenamed("payload", "value")
    from_csv = scratch_table(ingest.decode_payloads(loaded), "decoded-csv")
    valid = F.col("reject_reason").isNull()
    found = (dedupe_pings(pings), stored.where(valid), ingest.load_track_lines(lines), from_csv.where(valid))
    merged = merge_sources(dict(zip(SOURCES, found, strict=True))).withColumn("ping_date", F.to_date("ts"))
    write_results(merged, f"{target}/pings", ["ping_date"])

    def undecoded(rows: DataFrame) -> DataFrame:
        return rows.where(~valid).groupBy(F.col("reject_reason").alias("reason")).agg(F.count("*").alias("n"))

    lost = {
        "feed": ping_quality_report(pings).where("reason != 'ok'"),
        "store": undecoded(stored),
        "files": ingest.line_outcomes(lines).where("reason != 'loaded'"),
        "csv": ingest.csv_reject_counts(csv_lines).withColumnRenamed("reject_reason", "reason").unionByName(undecoded(from_csv)),
    }
    write_version(reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "reason", "n") for name, df in lost.items()]), f"{target}/rejects")
    return spark.read.schema(merged.schema).parquet(f"{target}/pings").drop("ping_date")
