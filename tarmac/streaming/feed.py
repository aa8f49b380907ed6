"""Streaming ingestion and running reports of the flight feed.

Feed files are headerless quoted CSV with flight number, departure time, delay
and airline, and land in one folder over time. Each job is a Structured
Streaming query with a checkpoint: the file source records which files it has
taken, so a restart picks up only new files and no row is counted twice. The
jobs run with ``availableNow`` triggers (process what has arrived, then stop),
which suits scheduled runs; the same query runs continuously with a
processing-time trigger.

A file's arrival time is its modification time as listed by the file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

FEED_SCHEMA = StructType(
    [
        StructField("flight_number", IntegerType(), True),
        StructField("departure_time", StringType(), True),
        StructField("delay", StringType(), True),
        StructField("airline", StringType(), True),
    ]
)
FEED_COLUMNS = ["file_name", "flight_number", "departure_time", "delay", "airline"]
LATE_AFTER = "24 hours"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]"


def read_feed_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed feed rows as a stream: file name, flight number, departure time, delay, airline, arrival.

    The schema is declared (no inference). Departure times are ISO local
    date-times with or without seconds and fraction; delays are read as
    doubles, blank giving null.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).options(header=False, mode="PERMISSIVE", escape='"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(src)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        "flight_number",
        F.try_to_timestamp("departure_time", F.lit(ISO_LOCAL)).alias("departure_time"),
        F.col("delay").try_cast("double").alias("delay"),
        "airline",
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def ingest_flight_feed(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Append the rows of newly arrived files to the columnar table at ``dst``, each file once.

    By default it takes what has arrived and stops. With ``every`` (for
    example ``"1 minute"``) it keeps running with that processing-time trigger
    and the running query is returned.
    """
    rows = read_feed_stream(spark, src, max_files_per_trigger).select(*FEED_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", dst)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def _complete_to_table(agg: DataFrame, dst: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(dst)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def airline_totals(rows: DataFrame) -> DataFrame:
    """Running flights, delays of 15 minutes or more, mean and largest delay per airline."""
    return rows.groupBy("airline").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("delay") >= 15).alias("delayed"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per arrival date: rows, rows departing over a day before arrival, rows whose time did not parse."""
    late = F.col("departure_time") < F.col("arrived_at") - F.expr(f"INTERVAL {LATE_AFTER}")
    return rows.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("departure_time").isNull()).alias("unparsed"),
    )


def feed_delays_by_airline(spark: SparkSession, src: str, dst: str, checkpoint: str) -> None:
    """Keep the table at ``dst`` equal to the per-airline totals over every file taken so far.

    The aggregation state lives in the checkpoint; each micro-batch rewrites
    the (small, one row per airline) result table.
    """
    _complete_to_table(airline_totals(read_feed_stream(spark, src)), dst, checkpoint)


def feed_late_departures(spark: SparkSession, src: str, dst: str, checkpoint: str) -> None:
    """Keep the table at ``dst`` equal to the per-arrival-date late counts over every file taken so far."""
    _complete_to_table(late_arrivals(read_feed_stream(spark, src)), dst, checkpoint)
