"""Command-line interface to refresh, stream into, repair, compact or query a warehouse."""

import argparse
import logging
from collections.abc import Sequence

from pitwall import catalog
from pitwall.plans.refresh import refresh
from pitwall.repairs import jobs
from pitwall.runtime.session import build_session
from pitwall.sources.manifest import TrackedFeeds
from pitwall.sources.responses import Feeds
from pitwall.streaming import loads
from pitwall.streaming.streams import read_parquet_stream
from pitwall.upkeep.compaction import compact
from pitwall.upkeep.retention import get_file_states
from pitwall.warehouse.folded_log import list_superseded_folders
from pitwall.warehouse.store import Warehouse

STREAMS = {
    "results": loads.ContinuousResultsLoad,
    "laps": loads.ContinuousLapLoad,
    "weather": loads.ContinuousWeatherLoad,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitwall").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--feeds", required=True, help="folder of the landed response tables"
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="warehouse folder, made if missing"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common_parser], help="load the feeds, publish reports"
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder for the reports and chart tables"
    )
    refresh_parser.add_argument(
        "--seasons", type=int, nargs="+", help="seasons to load (default: all)"
    )
    refresh_parser.add_argument(
        "--row-cap", type=int, help="most new rows per series and feed (default: all)"
    )
    refresh_parser.set_defaults(run=_run_refresh)

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="load one feed as files land"
    )
    stream_parser.add_argument("facts", choices=STREAMS)
    stream_parser.add_argument(
        "--state", required=True, help="folder in which the stream keeps its place"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute' (default: stop when caught up)"
    )
    stream_parser.set_defaults(run=_run_stream)

    repair_parser = subparsers.add_parser(
        "repair", help="mend stored rows, and publish again"
    )
    repair_parser.add_argument("rows", choices=("drivers", "results", "races"))
    repair_parser.add_argument(
        "--feeds", help="folder of the landed responses (not needed for drivers)"
    )
    repair_parser.add_argument("--warehouse", required=True, help="warehouse folder")
    repair_parser.add_argument("--output", required=True, help="folder for the reports")
    repair_parser.set_defaults(run=_run_repair)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a warehouse into few files"
    )
    compact_parser.add_argument(
        "--warehouse", required=True, help="warehouse folder, which is only read"
    )
    compact_parser.add_argument(
        "--into", required=True, help="new folder for the compacted warehouse"
    )
    compact_parser.add_argument(
        "--keep-runs", type=int, help="runs whose history stays (default: all)"
    )
    compact_parser.set_defaults(run=_run_compact)

    archivable_parser = subparsers.add_parser(
        "archivable", help="say which landed files no load needs any more"
    )
    archivable_parser.add_argument(
        "--feeds", required=True, help="folder of the landed responses"
    )
    archivable_parser.add_argument(
        "--warehouse", required=True, help="warehouse folder, which is only read"
    )
    archivable_parser.add_argument(
        "--save", metavar="FOLDER", required=True, help="new folder for the list"
    )
    archivable_parser.set_defaults(run=_run_archivable)

    query_parser = subparsers.add_parser(
        "query", help="run a query on a data folder, which is only read"
    )
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query_parser.add_argument("data_dir", metavar="DATA_DIR")
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    query_parser.set_defaults(run=_run_query)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that compaction replaced"
    )
    superseded_parser.add_argument(
        "folder", metavar="FOLDER", help="a warehouse or a stream's state"
    )
    superseded_parser.set_defaults(run=_run_superseded)

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_run_list)
    return parser


def _run_refresh(arguments: argparse.Namespace) -> int:
    result = refresh(
        build_session(),
        arguments.feeds,
        arguments.warehouse,
        arguments.output,
        arguments.seasons,
        arguments.row_cap,
    )
    result.summary.orderBy("series_id").show()
    return 1 if result.failures else 0


def _run_stream(arguments: argparse.Namespace) -> int:
    spark = build_session()
    loader = STREAMS[arguments.facts](
        Warehouse(spark, arguments.warehouse),
        Feeds.open(spark, arguments.feeds),
        arguments.state,
    )
    landing_path = Warehouse(spark, arguments.feeds).location(loader.responses)
    loader.start(
        read_parquet_stream(spark, landing_path, loader.responses), arguments.interval
    ).awaitTermination()
    return 0


def _run_repair(arguments: argparse.Namespace) -> int:
    if arguments.rows != "drivers" and not arguments.feeds:
        raise SystemExit(f"Repairing {arguments.rows} needs --feeds.")
    warehouse = Warehouse.open(build_session(), arguments.warehouse)
    if arguments.rows == "drivers":
        jobs.repair_drivers(warehouse, arguments.output).filter(
            "merged_drivers > 0"
        ).show()
    else:
        job = jobs.repair_results if arguments.rows == "results" else jobs.repair_races
        job(
            warehouse, TrackedFeeds.open(arguments.feeds, warehouse), arguments.output
        ).show()
    return 0


def _run_compact(arguments: argparse.Namespace) -> int:
    warehouse = Warehouse.open(build_session(), arguments.warehouse)
    report = compact(warehouse, arguments.into, arguments.keep_runs)
    report.show(report.count(), truncate=False)
    return 0


def _run_archivable(arguments: argparse.Namespace) -> int:
    warehouse = Warehouse.open(build_session(), arguments.warehouse)
    file_states = get_file_states(
        warehouse, TrackedFeeds.on_trial(arguments.feeds, warehouse)
    )
    file_states.write.csv(arguments.save, header=True, escape='"')
    return 0


def _run_superseded(arguments: argparse.Namespace) -> int:
    for folder in list_superseded_folders(build_session(), arguments.folder):
        print(folder)
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    result = catalog.queries()[arguments.name](build_session(), arguments.data_dir)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()
    return 0


def _run_list(_: argparse.Namespace) -> int:
    for name, query in catalog.queries().items():
        print(f"{name:26}{query.__doc__.splitlines()[0]}")
    return 0
