"""Tests for running, interrupting and resuming pipeline steps."""

from dataclasses import replace

import pandas as pd
import pytest
from groundstop.config import Boosting, Settings
from groundstop.errors import MissingInputError
from groundstop.models.index_state import load_index
from groundstop.plans import disruption, history, pipeline, scoring, training
from groundstop.session import stage, temporary_stages
from groundstop.sources import storage
from tests.support import assert_same_table, sorted_rows, stopped_before_writing

FAST_SETTINGS = Settings(boosting=Boosting(rounds=3))


def get_step_outcomes(report_df) -> list[str]:
    return [outcome for _, outcome in sorted_rows(report_df, "step_no", "outcome")]


def test_pipeline_runs_end_to_end_and_persists_step_outputs(spark, small_dir, tmp_path):
    out_dir = str(tmp_path)
    first_run = sorted_rows(
        pipeline.run_all_steps(spark, small_dir, out_dir, FAST_SETTINGS)
    )
    assert [row[:2] for row in first_run] == list(enumerate(pipeline.STEP_NAMES, 1))
    assert (
        sorted_rows(pipeline.run_all_steps(spark, small_dir, out_dir, FAST_SETTINGS))
        == first_run
    )

    training_df = training.training_table(spark, small_dir)
    assert_same_table(
        spark.read.parquet(f"{out_dir}/training_table.parquet"), training_df
    )
    assert first_run[-1][2] == training_df.where("split = 'test'").count()

    scoring_settings = replace(FAST_SETTINGS, trained_model=f"{out_dir}/model")
    predictions_df = spark.read.parquet(f"{out_dir}/predictions.parquet").drop(
        "disruption_index"
    )
    rescored_df = scoring.saved_model_predictions(
        spark, small_dir, settings=scoring_settings
    )
    assert_same_table(rescored_df, predictions_df)
    score_counts_df = (
        history.history_report(spark, out_dir).groupBy("section").sum("n_scores")
    )
    assert sorted_rows(score_counts_df) == [
        ("airport", first_run[-1][2]),
        ("hour", first_run[-1][2]),
    ]

    report_df = pipeline.run_all_steps(
        spark, small_dir, out_dir, FAST_SETTINGS, ["export"]
    )
    assert sorted_rows(report_df) == [(None, "export", 17)]
    exported_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "exports" / "predictions.csv").glob("*.csv"))
    )
    assert list(exported_pdf) == [
        "timestamp",
        "airport_code",
        "Raw_Prediction",
        "Final_Score_0_100",
    ]
    assert sorted(exported_pdf.timestamp) == [
        str(hour) for (hour,) in sorted_rows(predictions_df, "hour_ts")
    ]


def test_resume_reruns_interrupted_step(spark, small_dir, tmp_path):
    out_dir = str(tmp_path)
    with stopped_before_writing("filtered_flights.parquet/_finished.json"):
        pipeline.run_all_steps(spark, small_dir, out_dir)
    files_before = sorted((tmp_path / "clean_weather.parquet").iterdir())

    assert (
        get_step_outcomes(pipeline.resume_steps(spark, small_dir, out_dir))
        == ["skipped"] * 3 + ["ran"] * 2
    )
    assert sorted((tmp_path / "clean_weather.parquet").iterdir()) == files_before
    stored_df = spark.read.parquet(f"{out_dir}/disruption.parquet")
    assert_same_table(stored_df, disruption.build_disruption(spark, small_dir))


def test_resume_detects_newer_inputs_and_changed_settings(spark, small_dir, tmp_path):
    out_dir = str(tmp_path)
    steps = ["filter_flights", "build_disruption"]
    pipeline.run_all_steps(spark, small_dir, out_dir, steps=steps)
    pipeline.run_all_steps(spark, small_dir, out_dir, steps=steps[:1])
    assert get_step_outcomes(
        pipeline.resume_steps(spark, small_dir, out_dir, steps=steps)
    ) == ["skipped", "ran"]
    new_settings = Settings(carrier="4Q")
    assert get_step_outcomes(
        pipeline.resume_steps(spark, small_dir, out_dir, new_settings, steps)
    ) == ["ran", "ran"]


def test_resume_detects_missing_output_files(spark, small_dir, tmp_path):
    out_dir, steps = str(tmp_path), ["filter_flights"]
    ((*_, n_rows),) = sorted_rows(
        pipeline.run_all_steps(spark, small_dir, out_dir, steps=steps)
    )
    for path in (tmp_path / "filtered_flights.parquet").glob("*.parquet"):
        path.unlink()
    report_df = pipeline.resume_steps(spark, small_dir, out_dir, steps=steps)
    assert sorted_rows(report_df, "outcome", "n_rows") == [("ran", n_rows)]


def test_full_fit_does_not_overwrite_frozen_index(spark, small_dir, tmp_path):
    disruption.extend_index_frozen(spark, small_dir, str(tmp_path))
    frozen_state = load_index(spark, f"{tmp_path}/frozen_index")
    disruption.build_disruption(spark, small_dir, str(tmp_path))
    assert load_index(spark, f"{tmp_path}/frozen_index") == frozen_state
    assert load_index(spark, str(tmp_path)) != frozen_state


def test_temporary_stages_deletes_only_files_staged_in_context(spark):
    retained_df = stage(spark.range(3))
    with temporary_stages(spark):
        temp_file, *_ = stage(spark.range(3)).inputFiles()
    assert retained_df.count() == 3 and not storage.exists(spark, temp_file)


def test_step_with_missing_input_fails_without_writing(spark, small_dir, tmp_path):
    with pytest.raises(
        MissingInputError, match="'filtered_flights'.*run filter_flights first"
    ):
        pipeline.run_all_steps(
            spark, small_dir, str(tmp_path), steps=["build_disruption"]
        )
    assert list(tmp_path.iterdir()) == []
