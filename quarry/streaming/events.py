"""Streaming over the product event table: daily counts per type and replay-safe
de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_day
from quarry.session import output_path, prepare
from quarry.sources.tables import schema
from quarry.streaming.common import file_stream, run_available
from quarry.streaming.daylog import advance, closing_windows, extent, instant, open_windows, stored, write_batch

LATENESS = dt.timedelta(hours=1)
WINDOW = dt.timedelta(days=1)
WINDOW_COLUMNS = ["window_start", "window_end", "event_type", "n_events", "total_value"]
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, event_type string, n_events bigint, total_value double, "
                 "window_day date, batch_id int")


def _summed(parts: DataFrame) -> DataFrame:
    """Whole windows from the counts of single batches."""
    return parts.groupBy("window_start", "window_end", "event_type").agg(F.sum("n_events").alias("n_events"), F.sum("total_value").alias("total_value"))


def window_counts_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                         glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count events per type in daily windows of event time as files arrive.

    Each batch leaves its counts, so no event is read twice. Events more than LATENESS older
    than the newest one of earlier batches are late and dropped. Once the newest event is that
    far past a window, it is final: its counts are added up and go to ``target/final``, once.
    Returned are the final windows and those still open, with their counts so far."""
    parts, final, clock = f"{target}/parts", f"{target}/final", f"{target}/clock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.where("ts is not null").withColumn("at", F.col("ts").cast("timestamp")).persist()
        times = extent(events, "at")
        if times is not None:
            before, now = advance(spark, clock, times[1], batch_id)
            in_time = events if before is None else events.where(F.col("at") >= instant(before - LATENESS))
            counts = in_time.groupBy(F.window("at", "1 day").alias("w"), "event_type").agg(F.count("*").alias("n_events"), F.sum("value").alias("total_value"))
            write_batch(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "n_events", "total_value",
                                      utc_day(F.col("w.start")).alias("window_day")), parts, batch_id, ["window_day"], spread="event_type")
            write_batch(_summed(closing_windows(stored(spark, parts, WINDOW_SCHEMA, batch_id + 1), before, now, LATENESS, WINDOW)), final, batch_id)
        events.unpersist()

    run_available(file_stream(spark, source_dir, schema("events"), glob, files_per_batch).writeStream
                  .foreachBatch(handle).option("checkpointLocation", checkpoint))
    still_open = open_windows(spark, stored(spark, parts, WINDOW_SCHEMA), clock, LATENESS, WINDOW)
    return stored(spark, final, WINDOW_SCHEMA).select(*WINDOW_COLUMNS).unionByName(_summed(still_open).select(*WINDOW_COLUMNS))


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run over the event table, then restart from the same checkpoint: the restart
    finds no new input and must not add any rows."""
    prepare(spark)
    base = output_path(spark, "stream_window_counts")
    window_counts_stream(spark, tables_dir, base, f"{base}/checkpoint", glob="events.parquet")
    return window_counts_stream(spark, tables_dir, base, f"{base}/checkpoint", glob="events.parquet")


def dedup_events_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                        files_per_batch: int = 1, horizon: str | None = None) -> DataFrame:
    """Pass on each event_id once as files arrive, appending to a Parquet sink.

    By default every event_id ever passed on is kept in the streaming state (RocksDB
    when configured by ``quarry.session.prepare``), so a replay is dropped however late
    it comes and whatever its event time, including rows without one. With
    ``horizon`` (e.g. "1 day") keys are instead forgotten once the event-time watermark
    is that far past them, bounding the state for sources whose event times are
    reliable; a replay older than the watermark is then dropped as late.
    """
    src = file_stream(spark, source_dir, schema("events"), files_per_batch=files_per_batch)
    if horizon:
        timed = src.withColumn("_et", F.col("ts").cast("timestamp")).withWatermark("_et", horizon)
        out = timed.dropDuplicatesWithinWatermark(["event_id"]).drop("_et")
    else:
        out = src.dropDuplicates(["event_id"])
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.schema(schema("events")).parquet(sink)


# ---------------------------------------------------------------- result SQL (DuckDB)

STREAM_WINDOW_COUNTS_SQL = r"""
SELECT time_bucket(INTERVAL 1 DAY, ts) AS window_start, time_bucket(INTERVAL 1 DAY, ts) + INTERVAL 1 DAY AS window_end,
       event_type, count(*) AS n_events, sum(value) AS total_value
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""
