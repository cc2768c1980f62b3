"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cabgrid.functions.cells import Grid
from cabgrid.jobs.archive import TripArchive
from cabgrid.jobs.cleaning import recover_trips, sort_out_trips
from cabgrid.jobs.daily_counts import DailyRouteCounts
from cabgrid.jobs.exports import export_routes, export_trips
from cabgrid.jobs.history import append_history
from cabgrid.jobs.report import ReportJob, ReportPaths, run_report
from cabgrid.operators.map_boxes import with_map_boxes
from cabgrid.operators.report import DEFAULT_SPEC, ROUTE_KEYS, ReportSpec
from cabgrid.operators.routes import name_routes, routed_trips
from cabgrid.plans.catalog import get_all_queries
from cabgrid.schema import FEED_SCHEMA, LINE_SCHEMA
from cabgrid.session import build_session
from cabgrid.sources.files import Folder
from cabgrid.sources.reports import read_report_text, write_report
from cabgrid.sources.tables import stream_parquet
from cabgrid.sources.trips import read_box_map, read_trips, stream_lines, stream_trips
from cabgrid.sources.versioned import find_unreferenced_folders
from cabgrid.streaming.positions import keep_cab_positions
from cabgrid.streaming.report import keep_latest_report
from cabgrid.streaming.routes import keep_route_bursts, keep_route_totals
from cabgrid.streaming.sinks import COMPACTION_INTERVAL, StreamTarget
from cabgrid.streaming.trips import store_clean_trips, store_distinct_trips
from cabgrid.streaming.windows import keep_window_counts, publish_window_rankings

STREAM_JOBS = {
    "clean-trips": lambda df, target, spec: store_clean_trips(df, target, spec.grid),
    "distinct-trips": lambda df, target, spec: store_distinct_trips(df, target),
    "latest-report": keep_latest_report,
    "window-rankings": lambda df, target, spec: publish_window_rankings(
        df, target, spec.grid
    ),
    "window-counts": lambda df, target, spec: keep_window_counts(df, target, spec.grid),
    "route-totals": lambda df, target, spec: keep_route_totals(df, target, spec.grid),
    "route-bursts": lambda df, target, spec: keep_route_bursts(df, target, spec.grid),
    "cab-positions": lambda df, target, spec: keep_cab_positions(df, target, spec.grid),
}


def _grid_from_args(args: argparse.Namespace) -> Grid:
    return Grid(
        **{field.name: getattr(args, f"grid_{field.name}") for field in fields(Grid)}
    )


def _report_spec_from_args(args: argparse.Namespace) -> ReportSpec:
    return ReportSpec(args.route_key, args.minutes, args.routes, _grid_from_args(args))


def _read_input_trips(args: argparse.Namespace) -> DataFrame:
    if args.format == "archive":
        return TripArchive.existing(build_session(), args.input).read()
    return read_trips(build_session(), args.input, args.format)


def _read_input_stream(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    reads_raw_lines = args.job == "clean-trips"
    if args.format == "parquet":
        return stream_parquet(
            spark, args.input, LINE_SCHEMA if reads_raw_lines else FEED_SCHEMA
        )
    if args.job in ("window-rankings", "cab-positions"):
        raise ValueError(f"{args.job} needs times of arrival, so it reads Parquet only")
    return (
        stream_lines(spark, args.input)
        if reads_raw_lines
        else stream_trips(spark, args.input)
    )


def _validate_output_path(args: argparse.Namespace) -> str:
    """Return the output path, raising ValueError if overwriting it would delete the input."""
    if Folder(build_session(), args.output).holds(args.input):
        raise ValueError(f"overwriting {args.output} would destroy the input")
    return args.output


def report(args: argparse.Namespace) -> None:
    """Write the top routes report, with its audit record and text line."""
    output_paths = ReportPaths.under(args.output)
    job = ReportJob(
        args.input,
        output_paths,
        _report_spec_from_args(args),
        args.format,
        args.live,
        args.clock,
        args.append,
    )
    run_report(build_session(), job).show(truncate=False, vertical=True)


def history(args: argparse.Namespace) -> None:
    """Append the reports for logged runs to a CSV history."""
    append_history(
        build_session().read.parquet(args.runs),
        _read_input_trips(args),
        args.output,
        _grid_from_args(args),
    )


def convert_reports(args: argparse.Namespace) -> None:
    """Convert text reports of any format version to CSV in a new folder."""
    write_report(
        read_report_text(build_session(), args.input), args.output, mode="errorifexists"
    )


def locate(args: argparse.Namespace) -> None:
    """Enrich cleaned trips with cells, map boxes and districts, and write them to a new Parquet folder."""
    boxes = read_box_map(build_session(), args.map)
    grid = _grid_from_args(args)
    enriched_trips = with_map_boxes(
        routed_trips(_read_input_trips(args), grid), boxes, grid
    )
    name_routes(enriched_trips).drop("pickup_us", "dropoff_us").write.parquet(
        args.output
    )


def clean(args: argparse.Namespace) -> None:
    """Split trips into a clean table and a quarantine table."""
    job = recover_trips if args.recover else sort_out_trips
    job(_read_input_trips(args), _validate_output_path(args), _grid_from_args(args))


def trip_export(args: argparse.Namespace) -> None:
    """Export valid trips within the grid bounds as CSV."""
    export_trips(
        _read_input_trips(args),
        _validate_output_path(args),
        _grid_from_args(args),
        args.single_file,
    )


def route_export(args: argparse.Namespace) -> None:
    """Export the latest top routes as a single CSV file."""
    export_routes(
        _read_input_trips(args),
        _validate_output_path(args),
        _report_spec_from_args(args),
    )


def load(args: argparse.Namespace) -> None:
    """Load new CSV files into the trip archive."""
    loaded_files = TripArchive(build_session(), args.archive).load_files(args.input)
    print(f"loaded {len(loaded_files)} new files")


def merge_feed(args: argparse.Namespace) -> None:
    """Upsert feed messages into the trip archive and optionally refresh its daily route counts."""
    spark = build_session()
    archive = TripArchive(spark, args.archive)
    feed = spark.read.parquet(args.feed)
    # Refresh the counts first: after the merge, the archive no longer returns the replaced rows.
    if args.counts:
        counts = DailyRouteCounts(spark, args.counts, _grid_from_args(args))
        if not counts.table.exists():
            counts.store(archive.read())
        counts.refresh(archive.read(), feed)
    print(f"stored {archive.merge_feed(feed)} new and corrected trips")


def fold_corrections(args: argparse.Namespace) -> None:
    """Compact the archive's date partitions that contain corrected trips to speed up reads."""
    print(
        f"rewrote {len(TripArchive.existing(build_session(), args.archive).fold_corrections())} dates"
    )


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    target = StreamTarget.under(args.output, args.interval, args.rewrite_every)
    STREAM_JOBS[args.job](
        _read_input_stream(args), target, _report_spec_from_args(args)
    ).awaitTermination()


def list_unused(args: argparse.Namespace) -> None:
    """List the unreferenced folders of an archive or a versioned streaming output table."""
    for folder in find_unreferenced_folders(build_session(), args.table, args.keep):
        print(folder)


def query(args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    result = get_all_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def list_queries(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:<30}{inspect.getdoc(query_fn).splitlines()[0]}")


def _add_trip_file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="file, folder or pattern of trip files"
    )
    parser.add_argument(
        "--format", default="csv", choices=("csv", "parquet", "orc", "archive")
    )
    parser.add_argument("--output", required=True, help="folder to write to")


def _add_grid_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "grid", "the origin is the centre of cell 1.1; size counts cells"
    )
    for field in fields(Grid):
        option = f"--grid-{field.name.replace('_', '-')}"
        group.add_argument(option, type=field.type, default=field.default, metavar="N")


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("report")
    group.add_argument(
        "--route-key",
        choices=ROUTE_KEYS,
        default=DEFAULT_SPEC.route_key,
        help="what routes run between",
    )
    group.add_argument(
        "--minutes",
        type=float,
        default=DEFAULT_SPEC.minutes,
        help="length of the window",
    )
    group.add_argument(
        "--routes",
        type=int,
        default=DEFAULT_SPEC.routes,
        help="number of routes to list",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(
        prog="cabgrid", description="Taxi route analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(command)
        return command

    command = add_command(
        "report", report, _add_trip_file_options, _add_report_options, _add_grid_options
    )
    command.add_argument(
        "--live", action="store_true", help="end the window at the clock"
    )
    command.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="a live run's clock; now by default",
    )
    command.add_argument(
        "--append",
        action="store_true",
        help="keep the earlier reports in the report CSV",
    )

    command = add_command("history", history, _add_trip_file_options, _add_grid_options)
    command.add_argument("--runs", required=True, help="Parquet log of report runs")

    command = add_command("convert-reports", convert_reports)
    command.add_argument(
        "--input", required=True, help="file, folder or pattern of report text"
    )
    command.add_argument("--output", required=True, help="new folder to write to")

    command = add_command("locate", locate, _add_trip_file_options, _add_grid_options)
    command.add_argument(
        "--map", required=True, help="CSV of box_id, district, west, east, south, north"
    )

    command = add_command("clean", clean, _add_trip_file_options, _add_grid_options)
    command.add_argument(
        "--recover",
        action="store_true",
        help="fill missing points from neighbouring trips",
    )

    add_command(
        "export-routes",
        route_export,
        _add_trip_file_options,
        _add_report_options,
        _add_grid_options,
    )

    command = add_command(
        "export-trips", trip_export, _add_trip_file_options, _add_grid_options
    )
    command.add_argument(
        "--single-file", action="store_true", help="write one file, in one task"
    )

    command = add_command("load", load)
    command.add_argument(
        "--input", required=True, help="file, folder or pattern of trip CSV"
    )
    command.add_argument("--archive", required=True, help="folder of the archive")

    command = add_command("merge-feed", merge_feed, _add_grid_options)
    command.add_argument("--feed", required=True, help="Parquet feed messages")
    command.add_argument("--archive", required=True, help="folder of the archive")
    command.add_argument("--counts", help="folder of the daily route counts")

    command = add_command("fold-corrections", fold_corrections)
    command.add_argument("--archive", required=True, help="folder of the archive")

    command = add_command("stream", stream, _add_report_options, _add_grid_options)
    command.add_argument(
        "job", choices=STREAM_JOBS, help="the report options apply to latest-report"
    )
    command.add_argument("--input", required=True, help="folder in which files arrive")
    command.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    command.add_argument(
        "--output",
        required=True,
        help="folder for the result and the stream's progress",
    )
    command.add_argument(
        "--interval", help='keep running with a batch this often, as in "30 seconds"'
    )
    command.add_argument(
        "--rewrite-every",
        type=int,
        default=COMPACTION_INTERVAL,
        help="most batches between rewrites of totals",
    )

    command = add_command("unused-folders", list_unused)
    command.add_argument("--table", required=True, help="folder of the table")
    command.add_argument(
        "--keep", type=int, default=2, help="number of recent states to keep readable"
    )

    command = add_command("query", query)
    command.add_argument("name", choices=get_all_queries(), metavar="name")
    command.add_argument(
        "--data",
        required=True,
        help="folder that holds trips.parquet and the other tables",
    )
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet; else show the first rows",
    )

    add_command("list", list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.error(str(exc))
