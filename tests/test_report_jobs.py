"""Tests for the output files of the report and history jobs, including after an interrupted run."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from cabgrid.jobs.history import append_history
from cabgrid.plans import reports
from cabgrid.plans.catalog import load_sql
from tests.comparing import assert_same_rows
from tests.made_up import at, make_df, make_trip

TRIPS = [
    make_trip("1.1", "2.2"),
    make_trip("1.1", "2.2"),
    make_trip("3.3", "4.4", dropoff=20),
]


def read_output_lines(output_dir: str | Path) -> list[str]:
    return [
        line
        for file in sorted(Path(output_dir).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_old_reports_round_trip_through_csv(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_df = reports.read_old_reports(spark, data_dir).drop("report_id")
    assert_same_rows(reports.report_round_trip(spark, data_dir), expected_df)


def test_history_appends_only_new_runs(spark, tmp_path):
    start_time = "2023-05-10 12:00:00.900"
    runs = [
        {
            "run_id": run_id,
            "job_start_time": start_time,
            "clock_time": at(minute),
            "live_flag": flag,
        }
        for run_id, (minute, flag) in enumerate(
            [(15, "N"), (15, "Y"), (5, "N"), (25, "y")]
        )
    ]
    path = tmp_path / "history"
    trips = make_df(spark, TRIPS)
    append_history(make_df(spark, runs[:2], "report_runs"), trips, str(path))
    existing_files = set(path.glob("part-*"))
    for _ in range(2):
        history = append_history(make_df(spark, runs, "report_runs"), trips, str(path))

    assert existing_files < set(path.glob("part-*"))
    result = history.orderBy("run_id").select(
        "dropoff_datetime", "start_cell_id_2", "delay_in_sec"
    )
    assert result.collect() == [
        (at(10), None, 900),
        (at(15), None, 900),
        (None, None, 300),
        (at(20), "3.3", 1500),
    ]


def test_history_excludes_uncommitted_files_from_killed_append(spark, tmp_path):
    runs = make_df(spark, [{"run_id": 1, "clock_time": at(15)}], "report_runs")
    trips = make_df(spark, TRIPS)
    # Spark leaves a completed task's output at this path if the job is killed before it commits.
    append_history(
        runs,
        trips,
        str(tmp_path / "_temporary" / "0" / "task_202305100000_0000_m_000000"),
    )
    assert append_history(runs, trips, str(tmp_path)).count() == 1
