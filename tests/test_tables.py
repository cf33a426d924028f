"""Tests for table schemas, missing inputs, CSV exports and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from groundstop.errors import GroundstopError, MissingInputError, SizeLimitError
from groundstop.plans import disruption, history, ingestion, scoring, training, weather
from groundstop.session import collect_bounded, new_folder, shared_folder
from tests.support import assert_same_table, sorted_rows, session_options


@pytest.mark.parametrize(
    "job, table",
    [
        (ingestion.prepare_stations, "stations"),
        (weather.clean_weather, "observations"),
        (disruption.build_disruption, "flights"),
        (training.training_table, "observations"),
        (scoring.score_scenarios, "model_nodes"),
        (history.history_report, "score_history"),
    ],
)
def test_missing_input_error_includes_table_name(spark, tmp_path, job, table):
    with pytest.raises(MissingInputError, match=f"'{table}' is missing"):
        job(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "observations.csv").write_text("source_file,obs_date,tmp,vis\n")
    with pytest.raises(MissingInputError, match="no column 'wnd'"):
        weather.hourly_weather(spark, str(tmp_path))


def test_reads_history_csv_without_airports_or_line_numbers(spark, tmp_path, caplog):
    (tmp_path / "score_history.csv").write_text(
        "timestamp,Raw_Prediction,Final_Score_0_100\n"
        "2022-03-13 02:00:00,0.5,30\nnever,1.5,10\n2022-03-13 02:00:00,2.5,text\n"
    )
    assert sorted_rows(history.history_report(spark, str(tmp_path))) == [
        ("airport", "Unknown", 2, 20.0, 1),
        ("hour", "02", 1, 30.0, 1),
    ]
    assert "no column airport_code; using 'Unknown'" in caplog.text
    preview_df = history.history_preview(spark, str(tmp_path))
    assert sorted_rows(preview_df, "line_no", "old_prediction") == [
        (1, 0.5),
        (2, 1.5),
        (3, 2.5),
    ]


def test_export_preserves_global_order_across_files_and_splits(
    spark, small_dir, tmp_path
):
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "3000",
    }
    with session_options(spark, small_partition_conf):
        exported_df = weather.export_weather_csv(spark, small_dir, str(tmp_path))
    part_files = sorted((tmp_path / "clean_weather.csv").glob("*.csv"))
    rows = [
        line.split(",")
        for path in part_files
        for line in path.read_text().splitlines()[1:]
    ]
    keys = [(icao, hour) for icao, hour, *_ in rows]
    assert len(part_files) > 1 and keys == sorted(keys)
    row_numbers_df = exported_df.select(
        "icao", F.col("hour_ts").cast("string"), "row_no"
    )
    assert sorted_rows(row_numbers_df) == [
        (*key, row_no) for row_no, key in enumerate(keys, 1)
    ]
    assert_same_table(
        exported_df.drop("row_no"), weather.clean_weather(spark, small_dir)
    )


def test_scratch_output_uses_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", shared_folder(spark)) in new_folder(
        spark, "x"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(GroundstopError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_invalid_scenarios_are_quarantined_with_their_settings(
    spark, small_dir, tmp_path
):
    validation_df = scoring.validate_scenarios(spark, small_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/scenario_quarantine.parquet")
    invalid_df = validation_df.filter("NOT is_valid").drop("is_valid")
    assert "wind_speed_ms" in quarantine_df.columns and not invalid_df.isEmpty()
    assert_same_table(quarantine_df.select(invalid_df.columns), invalid_df)
