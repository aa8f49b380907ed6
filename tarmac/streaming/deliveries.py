"""Jobs over the feed as it was received: files delivered twice, delays by departure hour, and corrected flights.

The received lines land as Parquet with the name and arrival time of their file, and all lines of a file
come in one batch. Each job is a Structured Streaming query that sums a batch up and stores the
sums in a folder of the batch's own. A batch that is repeated after a failure replaces its folder, and the
checkpoint keeps a restart from taking files again, so nothing is counted twice. The report is made
from the stored sums, which are far fewer than the lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import as_number
from tarmac.sources.tables import overwrite_table
from tarmac.streaming.feed import ISO_LOCAL

DELIVERY_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, line_no long, flight_number string, departure_time string, delay string, airline string"
)
LINE = ["flight_number", "departure_time", "delay", "airline"]

#: How long an hour takes late flights after its end, and how far files may arrive out of order.
CLOSES_AFTER = "24 hours"


def read_deliveries(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The received lines as a stream."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)


def store_each_batch(
    rows: DataFrame, path: str, checkpoint: str, sum_up: Callable[[DataFrame], DataFrame] = lambda batch: batch, mode: str = "append"
) -> DataFrame:
    """Take all that has arrived and store ``sum_up`` of every batch under ``path``; all sums, with their ``batch``."""

    def store(batch: DataFrame, number: int) -> None:
        sum_up(batch).write.mode("overwrite").parquet(f"{path}/batch={number}")

    query = rows.writeStream.foreachBatch(store).outputMode(mode).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return rows.sparkSession.read.parquet(path)


# ------------------------------------------------------------- repeated files


def file_contents(lines: DataFrame) -> DataFrame:
    """One row for each file: arrival, number of distinct lines, and two fingerprints of their set.

    The fingerprints join the lines' hashes by exclusive or, so the order of lines has no part in them.
    """
    texts = [F.coalesce(c, F.lit("")) for c in LINE]
    distinct = lines.groupBy("file_name", *[t.alias(c) for t, c in zip(texts, LINE, strict=True)]).agg(F.min("arrived_at").alias("arrived_at"))
    return distinct.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("distinct_lines"),
        F.bit_xor(F.xxhash64(*LINE)).alias("content"), F.bit_xor(F.xxhash64(F.lit("again"), *LINE)).alias("content_again"),
    )


def repeated_files(files: DataFrame) -> DataFrame:
    """Files with the same lines as an earlier one, and the first of these; ties go to the smaller name."""
    same = ["content", "content_again", "distinct_lines"]
    first = files.groupBy(*same).agg(F.min(F.struct("arrived_at", "file_name")).alias("first"), F.count("*").alias("files"))
    return files.join(first.where("files > 1"), same).where("file_name <> first.file_name").select(
        "file_name", "arrived_at", F.col("first.file_name").alias("original_file"), F.col("first.arrived_at").alias("original_arrived_at"),
        "distinct_lines",
    )


def report_repeated_files(lines: DataFrame, files: str, dst: str, checkpoint: str) -> None:
    """Keep the table at ``dst`` equal to the repeated files among all that have arrived.

    ``files`` is where what is known of each file is kept, about a hundred bytes a file. Any time may lie
    between two deliveries, and an original may come after its copies.
    """
    overwrite_table(repeated_files(store_each_batch(lines, files, checkpoint, file_contents)), dst)


# ------------------------------------------------------------ delays by hour


def local_time(text: str) -> Column:
    """An ISO local date and time as it stands, without a zone; null if it is not one."""
    return F.when(F.try_to_timestamp(text, F.lit(ISO_LOCAL)).isNotNull(), F.col(text).try_cast("timestamp_ntz"))


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Flights in time, delayed and late by hour of departure and airline, apart for each hour of arrival.

    Rows are late if they arrive more than ``CLOSES_AFTER`` after the end of their hour. Spark keeps the
    counts of an hour of arrival until the watermark has passed it, so what it keeps does not grow with
    the feed.
    """
    hour = F.date_trunc("hour", local_time("departure_time")).cast("timestamp_ntz")
    late = F.col("arrived_at") > F.col("hour_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {CLOSES_AFTER}")
    rows = lines.select("arrived_at", F.col("arrived_at").cast("timestamp").alias("arrival"), hour.alias("hour_start"), "airline", "delay")
    rows = rows.where("hour_start is not null").withColumn("late", late).withWatermark("arrival", CLOSES_AFTER)
    return rows.groupBy(F.window("arrival", "1 hour").alias("arrived"), "hour_start", "airline").agg(
        F.count_if(~F.col("late")).alias("flights"),
        F.count_if(~F.col("late") & (as_number("delay") >= 15)).alias("delayed"),
        F.count_if("late").alias("late_rows"),
    )


def report_delays_by_hour(lines: DataFrame, counts: str, dst: str, checkpoint: str) -> None:
    """Keep the table at ``dst`` equal to the delays by departure hour and airline of all that has arrived.

    ``lines`` come about in order of arrival. ``counts`` is where the counts are kept as they change; the last
    ones of each hour of arrival hold, and add up to the report.
    """
    changes = store_each_batch(hourly_counts(lines), counts, checkpoint, mode="update")
    sums = ["flights", "delayed", "late_rows"]
    last = changes.groupBy("arrived", "hour_start", "airline").agg(F.max(F.struct("batch", *sums)).alias("last"))
    overwrite_table(last.groupBy("hour_start", "airline").agg(*[F.sum(f"last.{c}").alias(c) for c in sums]), dst)


# --------------------------------------------------------- corrected flights

DAY = "departure_day"
FLIGHT_SCHEMA = (
    "flight_number string, departure_time string, airline string, first_delay double, delay double, corrections long, deliveries long, "
    "last_arrived_at timestamp_ntz"
)


def merge_reports(lines: DataFrame) -> DataFrame:
    """One row for each flight: its first and last reported delay, and how often the report changed.

    Lines are of one flight if number and departure are the same and the airline differs in case at most.
    They count in order of arrival, then file and line. Delays that are not finite numbers are passed over.
    """
    number = as_number("delay")
    reported = F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)
    flight = ["flight_number", "departure_time", "carrier"]
    turn = ["arrived_at", "file_name", "line_no"]
    order = Window.partitionBy(*flight).orderBy(*turn)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = lines.select(*turn, "flight_number", "departure_time", "airline", DAY, F.lower("airline").alias("carrier"), reported.alias("reported"))
    rows = rows.withColumns({
        "corrects": F.col("reported") != F.last("reported", ignorenulls=True).over(before),
        "opens_file": ~F.col("file_name").eqNullSafe(F.lag("file_name").over(order)) | (F.row_number().over(order) == 1),
    })
    delay = F.when(F.col("reported").isNotNull(), F.struct(*turn, "reported"))
    return rows.groupBy(*flight, DAY).agg(
        F.min(F.struct(*turn, "airline")).alias("first"), F.min(delay).alias("early"), F.max(delay).alias("late"),
        F.count_if("corrects").alias("corrections"), F.count_if("opens_file").alias("deliveries"), F.max("arrived_at").alias("last_arrived_at"),
    ).select(
        "flight_number", "departure_time", F.col("first.airline").alias("airline"), F.col("early.reported").alias("first_delay"),
        F.col("late.reported").alias("delay"), "corrections", "deliveries", "last_arrived_at", DAY,
    )


def merge_corrections(lines: DataFrame, received: str, dst: str, checkpoint: str) -> None:
    """Keep the table at ``dst`` equal to :func:`merge_reports` of all lines that have arrived.

    Lines are kept under ``received`` by day of departure. A batch rewrites only the days that it brings
    lines for, from all their lines, so repeating it changes nothing. A very late correction is merged like any other.
    """
    spark = lines.sparkSession

    def merge(batch: DataFrame, number: int) -> None:
        batch.withColumn(DAY, F.substring("departure_time", 1, 10)).write.partitionBy(DAY).mode("overwrite").parquet(f"{received}/batch={number}")
        kept = spark.read.schema(f"{DELIVERY_SCHEMA}, batch int, {DAY} string").parquet(received)
        days = kept.where(F.col("batch") == number).select(DAY).distinct()
        touched = kept.where(F.coalesce(DAY, F.lit("")).isin([r[0] or "" for r in days.collect()]))
        merge_reports(touched).write.partitionBy(DAY).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(dst)

    query = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The flights that :func:`merge_corrections` keeps at ``path``."""
    return spark.read.schema(f"{FLIGHT_SCHEMA}, {DAY} string").parquet(path).drop(DAY)
