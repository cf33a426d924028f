"""Per-departure scoring: an as-of join of flights with hourly weather scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.columns import STATION_HOUR_KEY
from groundstop.functions.codes import icao_to_iata
from groundstop.functions.times import floor_hour, hours, is_zone_name, to_utc
from groundstop.operators.flights import with_schedule
from groundstop.session import broadcast_if_small


def score_departures(
    flights_df: DataFrame, targets_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Join each flight with a valid schedule to the score of its airport's latest completed hour.

    The as-of lookup runs on the flights' distinct airport-hours, and the results are joined back
    on that key. This avoids skew: a hub's flights are never sorted or gathered in a single task.
    """
    timezones_df = targets_df.filter(is_zone_name(F.col("tz_name"))).select(
        icao_to_iata("icao", "drop_first").alias("origin"), "icao", "tz_name"
    )
    departures_df = (
        with_schedule(flights_df)
        .filter(F.isnotnull("scheduled_at"))
        .join(broadcast_if_small(timezones_df), "origin", "left")
        .withColumn("departs_utc", to_utc(F.col("scheduled_at"), F.col("tz_name")))
        # Rows without a time zone have no `icao` to join on; the local hour only prevents skew.
        .withColumn(
            "hour_ts", floor_hour(F.coalesce("departs_utc", "scheduled_at")) - hours(1)
        )
    )

    weather = F.struct(F.col("hour_ts").alias("weather_hour"), "score", "band").alias(
        "weather"
    )
    keys_df = (
        departures_df.select(*STATION_HOUR_KEY).distinct().filter(F.isnotnull("icao"))
    )
    asof_window = Window.partitionBy("icao").orderBy("hour_ts")
    asof_scores_df = (
        keys_df.unionByName(
            scores_df.select(*STATION_HOUR_KEY, weather), allowMissingColumns=True
        )
        .withColumn("latest", F.last("weather", ignorenulls=True).over(asof_window))
        .filter(F.isnull("weather"))
        .select(*STATION_HOUR_KEY, "latest.*")
    )
    age = (
        (F.col("departs_utc") - F.col("weather_hour"))
        .cast("interval minute")
        .cast("bigint")
    )
    return departures_df.join(asof_scores_df, list(STATION_HOUR_KEY), "left").select(
        "origin",
        "scheduled_at",
        "departs_utc",
        "weather_hour",
        age.alias("age_minutes"),
        "score",
        "band",
    )
