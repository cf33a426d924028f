"""Replay stored tables through a streaming job in arrival order."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.times import floor_hour, time_literal
from groundstop.incremental.intake import Intake
from groundstop.session import run_concurrently
from groundstop.sources import storage
from groundstop.streaming.base import StreamJob

REPLAY_BATCHES = 3


def _arrival_slice_id(rows: DataFrame, n_slices: int) -> Column:
    """Bucket `received_at` into consecutive slices with roughly equal numbers of distinct hours."""
    quantiles = [k / n_slices for k in range(1, n_slices + 1)]
    hours_df = rows.select(floor_hour(F.col("received_at")).alias("hour")).distinct()
    (end_hours,) = hours_df.agg(F.percentile_approx("hour", quantiles)).first()
    start_times = [time_literal(end + timedelta(hours=1)) for end in end_hours or ()]
    return sum(
        (
            F.when(F.col("received_at") >= start, 1).otherwise(0)
            for start in start_times
        ),
        F.lit(0),
    )


def replay(job: StreamJob, *tables: DataFrame, n_batches: int = REPLAY_BATCHES) -> None:
    """Replay unprocessed rows into a job's input streams, restarting the job for each batch."""
    spark = job.spark
    slice_fn = partial(_arrival_slice_id, n_slices=n_batches)
    intakes = [Intake(df, f"{job.folder}/inbox/{i}") for i, df in enumerate(tables)]
    run_concurrently(spark, [partial(intake.take, slice_fn) for intake in intakes])
    batches = list(zip_longest(*(intake.waiting() for intake in intakes)))
    if batches:
        job.require_open()
    elif not storage.has_files(spark, intakes[0].delivered):
        # With no input files, no batch would run and the job would never create its tables.
        tables[0].limit(0).write.parquet(f"{intakes[0].delivered}/nothing")

    # Start the job once even without new rows, to complete any interrupted batch.
    for slices in batches or [()]:
        for intake, pending_slice in zip(intakes, slices):
            if pending_slice:
                intake.deliver(*pending_slice)
        streams = [
            spark.readStream.schema(df.schema).parquet(
                intake.delivered, recursiveFileLookup=True
            )
            for intake, df in zip(intakes, tables)
        ]
        job.start(*streams).awaitTermination()
