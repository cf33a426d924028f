"""Audits of duplicate deliveries and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.times import hours
from groundstop.session import broadcast_if_small, checkpoint

# Wait times to compare, in hours from the start of the event hour, up to four weeks.
CANDIDATE_WAIT_HOURS = (1, 2, 3, 6, 12, 24, 48, 72, 168, 672)


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Pair each non-empty duplicate file with the earliest identical file of the same `kind`.

    Only digests are shuffled, never file contents.
    """
    digests_df = checkpoint(
        files_df.select(
            "kind",
            "file_name",
            "received_at",
            F.sha2("file_bytes", 256).alias("digest"),
            F.length("file_bytes").cast("bigint").alias("size_bytes"),
        ).filter(F.col("size_bytes") > 0)
    )
    originals_df = (
        digests_df.groupBy("kind", "digest")
        .agg(
            F.min(F.struct("received_at", "file_name")).alias("original"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    return (
        digests_df.join(
            broadcast_if_small(checkpoint(originals_df)), ["kind", "digest"]
        )
        .filter(F.col("file_name") != F.col("original.file_name"))
        .select(
            "kind",
            "file_name",
            "received_at",
            F.col("original.file_name").alias("original_name"),
            F.col("original.received_at").alias("original_received_at"),
            "size_bytes",
        )
    )


def completeness_by_wait(df: DataFrame) -> DataFrame:
    """Count the rows and complete airport-hours received within each wait time, per `feed`."""
    on_time_counts = [
        F.count_if(F.col("lag") < hours(wait)) for wait in CANDIDATE_WAIT_HOURS
    ]
    hourly_df = (
        df.withColumn("lag", F.col("received_at") - F.col("hour_ts"))
        .groupBy("feed", "airport", "hour_ts")
        .agg(F.count("hour_ts").alias("n"), F.array(*on_time_counts).alias("in_time"))
        .filter(F.col("n") > 0)
        .withColumn("wait_hours", F.lit(list(CANDIDATE_WAIT_HOURS)))
    )
    return (
        hourly_df.select("feed", "n", F.inline(F.arrays_zip("wait_hours", "in_time")))
        .groupBy("feed", "wait_hours")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("in_time").alias("n_rows_in_time"),
            F.count("*").alias("n_hours"),
            F.count_if(F.col("in_time") == F.col("n")).alias("n_hours_complete"),
        )
    )
