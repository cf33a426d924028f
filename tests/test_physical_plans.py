"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from groundstop.operators import index
from groundstop.plans import flights, history, impact, scoring, weather
from groundstop.plans.inputs import JobInputs
from groundstop.session import broadcast_if_small, checkpoint
from tests.support import session_options

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    options = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }

    def get_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_options(spark, options):
        yield get_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_flights_are_pruned_and_preaggregated_before_single_shuffle(
    spark, small_dir, explain
):
    plan = explain(flights.hourly_flight_metrics(spark, small_dir))
    assert count_shuffles(plan) == 1 and "partial_avg" in plan
    assert "EqualTo(op_unique_carrier,WN)" in plan
    assert "source_file" not in plan and "received_at" not in plan
    assert plan.count("regexp_replace") == 1


def test_precipitation_scan_prunes_unused_columns(spark, small_dir, explain):
    plan = explain(weather.corrected_precipitation(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,obs_date:string,aa1:string>" in plan


def test_fill_and_windows_share_one_shuffle(spark, small_dir, explain):
    assert count_shuffles(explain(weather.clock_window_features(spark, small_dir))) == 2


@pytest.mark.parametrize(
    "job",
    [
        weather.decode_observations,
        flights.schedule_times,
        scoring.align_features,
        history.severity_bands,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, explain, job):
    plan = explain(job(spark, small_dir))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_scoring_evaluates_udf_once_without_shuffle(spark, small_dir, explain):
    severe_df = scoring.score_scenarios(spark, small_dir).filter("band = 'severe'")
    plan = explain(severe_df)
    assert (
        plan.count("ArrowEvalPython") == plan.count("Python") == 1
        and count_shuffles(plan) == 0
    )


def test_split_does_not_sort_training_rows(spark, small_dir, explain):
    plan = explain(JobInputs(spark, small_dir).training_set().rows)
    assert count_shuffles(plan) == 0 and "Window" not in plan


def test_train_label_scan_prunes_feature_columns(spark, small_dir, explain):
    plan = explain(
        JobInputs(spark, small_dir).training_set().train.select("disruption_index")
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "disruption_index" in read_schema and read_schema.count(":double") == 1


def test_top_n_limit_is_applied_per_partition(spark, small_dir, explain):
    assert "TakeOrderedAndProject" in explain(history.history_preview(spark, small_dir))
    plan = explain(impact.worst_hours_weather(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        weather.decode_observations,
        weather.hourly_weather,
        weather.decode_quality,
        flights.hourly_flight_metrics,
        flights.flight_row_accounting,
        scoring.score_scenarios,
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, small_dir, explain, job):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(spark, small_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_broadcast_applies_only_within_row_limit(spark, explain):
    large_df = spark.range(100)
    small_df = spark.range(10)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in explain(
            large_df.join(broadcast_if_small(small_df, limit=10), "id")
        )
        assert "Broadcast" not in explain(
            large_df.join(broadcast_if_small(small_df, limit=9), "id")
        )


def test_index_per_group_does_not_shuffle_skewed_carrier(spark, small_dir, explain):
    hourly_df = flights.hourly_flight_metrics(spark, small_dir).withColumn(
        "carrier", F.lit("WN")
    )
    assert (
        count_shuffles(explain(index.index_per_group(checkpoint(hourly_df), "carrier")))
        == 0
    )
