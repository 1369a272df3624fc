"""Tests for the CLI, from publishing recorded trips to dispatching them."""

import pytest

from curbline.cli import main
from curbline.dispatch.dispatcher import Dispatcher
from curbline.session import LIMIT_PREFIX, TaskLimits
from curbline.streaming.ingest import quarantine_table
from tests.comparing import sql_rows
from tests.conftest import session_settings


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "Find each request's ten nearest pool rows" in capsys.readouterr().out


def test_runs_job_and_writes_result(spark, small_data, tmp_path):
    main(
        ["run", "nearest_cabs", "--data", small_data, "--result", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10


def test_every_published_line_is_dispatched_pooled_or_quarantined(
    spark, small_data, tmp_path
):
    topics_arg = f"--topics={tmp_path}/topics"
    state_dir = f"{tmp_path}/state"
    main(
        [
            "publish",
            f"--lines={small_data}/trip_lines.parquet",
            topics_arg,
            "--rider-share=0.5",
        ]
    )
    main(["dispatch", topics_arg, "--output", state_dir, "--finish"])
    dispatcher = Dispatcher(spark, state_dir)
    output_dfs = dispatcher.outcomes(), dispatcher.assignments(), dispatcher.pool()
    counts = [
        df.count() for df in (*output_dfs, quarantine_table(spark, state_dir).read())
    ]
    assert all(counts)
    assert sum(counts) == len(
        sql_rows("FROM trip_lines WHERE line_no <> 1", small_data)
    )


def test_backfill_respects_round_seconds_option(spark, small_data, tmp_path):
    inputs = {"pool": "cab_pool", "pings": "cab_pings", "requests": "ride_requests"}
    path_args = [
        f"--{option}={small_data}/{name}.parquet" for option, name in inputs.items()
    ]
    main(["backfill", *path_args, f"--output={tmp_path}", "--round-seconds=30"])
    assert (
        Dispatcher(spark, str(tmp_path))
        .assignments()
        .select("round_id")
        .distinct()
        .count()
        == 2
    )


def test_task_limits_must_be_positive(spark):
    with session_settings(spark, {LIMIT_PREFIX + "tile_rows": 0}), pytest.raises(
        ValueError
    ):
        TaskLimits.of(spark)
