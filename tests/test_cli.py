"""End-to-end tests for each CLI subcommand."""

import pyarrow.parquet as pq
import pytest

from cabgrid.cli import main
from cabgrid.jobs.daily_counts import DailyRouteCounts
from cabgrid.plans.catalog import get_all_queries
from cabgrid.streaming.report import read_latest_report
from cabgrid.streaming.trips import read_clean_trips
from tests.made_up import (
    make_arrow_table,
    at,
    csv_line,
    make_message,
    make_trip,
    write_tables,
)

TRIPS = [
    make_trip("1.1", "2.2"),
    make_trip("1.1", "2.2", medallion="other"),
    make_trip("3.3", "4.4"),
    make_trip(total_amount=0.0),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a temporary directory of trip CSV and Parquet tables."""
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "depot.csv").write_text("\n".join(map(csv_line, TRIPS)))
    write_tables(
        tmp_path,
        trips=TRIPS,
        trip_feed=[make_message(1, 11, make_trip("1.1", "2.2", medallion="new"))],
        report_runs=[{"run_id": 7, "clock_time": at(15), "live_flag": "Y"}],
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def read_output_text(output_dir) -> str:
    return "".join(file.read_text() for file in output_dir.glob("part-*"))


def test_report_with_custom_clock_window_and_grid(run, tmp_path):
    options = "--live --clock 2023-05-10T12:15 --minutes 15 --routes 2 --grid-size 2"
    run(f"report --input ~/csv --output ~/out {options}")
    line = read_output_text(tmp_path / "out" / "text")
    assert line.startswith(
        "2023-05-10 12:00:00.0|2023-05-10 12:15:00.0|1.1|2.2|NULL|NULL|"
    )


def test_export_history_and_clean_commands(run, tmp_path):
    run("export-routes --input ~/csv --output ~/routes")
    run(
        "export-trips --input ~/trips.parquet --format parquet --output ~/export --single-file"
    )
    run("history --input ~/csv --runs ~/report_runs.parquet --output ~/history")
    run("clean --input ~/csv --output ~/sorted")
    assert read_output_text(tmp_path / "routes") == "1,1.1,2.2,2\n2,3.3,4.4,1\n"
    assert len(read_output_text(tmp_path / "export").splitlines()) == 3
    assert (
        "\n7,2023-05-10 11:45:00.0,2023-05-10 12:15:00.0,1.1,2.2,"
        in read_output_text(tmp_path / "history")
    )
    assert pq.read_table(tmp_path / "sorted" / "status=quarantine")[
        "reasons"
    ].to_pylist() == ["total"]


def test_load_merge_and_export_from_archive(spark, run, tmp_path, capsys):
    run("load --input ~/csv --archive ~/archive")
    run("merge-feed --feed ~/trip_feed.parquet --archive ~/archive --counts ~/counts")
    run("export-routes --input ~/archive --format archive --output ~/routes --routes 1")
    assert read_output_text(tmp_path / "routes") == "1,1.1,2.2,3\n"
    counts_df = DailyRouteCounts(spark, str(tmp_path / "counts")).read()
    assert max(counts_df.select("trips", "change").collect()) == (3, 1)

    correction = make_arrow_table(
        [make_message(99, 999, make_trip("3.3", "2.2"))], "trip_feed"
    )
    pq.write_table(correction, tmp_path / "correction.parquet")
    run("merge-feed --feed ~/correction.parquet --archive ~/archive")
    run("fold-corrections --archive ~/archive")
    capsys.readouterr()
    run("unused-folders --table ~/archive --keep 1")
    superseded = capsys.readouterr().out.splitlines()
    assert [folder.split("version=")[1][:2] for folder in superseded] == [
        "1-",
        "2-",
        "3-",
    ]


def test_stream_from_csv_source(spark, run, tmp_path):
    run("stream latest-report --input ~/csv --format csv --output ~/live")
    assert (
        read_latest_report(spark, str(tmp_path / "live" / "output"))
        .first()
        .start_cell_id_1
        == "1.1"
    )
    run("stream clean-trips --input ~/csv --format csv --output ~/clean")
    clean_trips = read_clean_trips(spark, str(tmp_path / "clean" / "output")).collect()
    assert sorted(row.start_cell for row in clean_trips) == ["1.1", "1.1", "3.3"]


def test_locate_and_convert_reports_commands(run, tmp_path):
    (tmp_path / "map.csv").write_text("7,Corner,-74.92,-74.91,41.47,41.48")
    run("locate --input ~/csv --map ~/map.csv --output ~/located")
    assert pq.read_table(tmp_path / "located")["start_district"].to_pylist() == [
        "Corner",
        "Corner",
        None,
    ]

    run("report --input ~/csv --output ~/out")
    run("convert-reports --input ~/out/text --output ~/converted")
    assert read_output_text(tmp_path / "converted") == read_output_text(
        tmp_path / "out" / "report"
    )


def test_list_and_query_commands(run, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    run("query route_counts_cell --data ~ --output ~/result")
    assert sorted(pq.read_table(tmp_path / "result")["trips"].to_pylist()) == [1, 2]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("report --input ~/csv --output ~/out --clock 2023-05-10", "only a live run"),
        ("export-trips --input ~/csv/depot.csv --output ~/csv", "destroy the input"),
        ("clean --input ~/csv --output file://~", "destroy the input"),
        ("report --input ~/nothing --output ~/out", "Path does not exist"),
        ("report --input ~/nothing --format archive --output ~/out", "no trip archive"),
        (
            "stream window-rankings --input ~/csv --format csv --output ~/out",
            "Parquet only",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
