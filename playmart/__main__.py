"""CLI for schedulers and ``spark-submit``. Cluster and catalog settings come from the Spark configuration."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from playmart.errors import PlaymartError
from playmart.maintenance.compaction import ROWS_PER_FILE, compact_fact
from playmart.maintenance.delivery import apply_delivery, run_upkeep
from playmart.maintenance.retraction import retract_and_report
from playmart.plans.refresh import refresh_warehouse
from playmart.ready_made import discover_queries
from playmart.reports.standard import standard_reports
from playmart.warehouse import Warehouse

_SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except PlaymartError as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A listening-data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_warehouse_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--database", default="playmart", help="catalog database of the warehouse"
        )
        subparser.add_argument(
            "--location",
            help="the warehouse's folder, if not Spark's default for the database",
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_warehouse_command(
        "refresh",
        _run_refresh,
        "rebuild the warehouse from raw JSON and show its reports",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of quarantining it",
    )
    append = add_warehouse_command(
        "append", _run_append, "add what is new in a further delivery of raw JSON"
    )
    upkeep = add_warehouse_command(
        "upkeep",
        _run_maintenance,
        "append, and also erase closed accounts and repair unmatched plays",
    )
    for subparser in (refresh, append, upkeep):
        subparser.add_argument(
            "--songs", required=True, help="folder or archive of song files"
        )
        subparser.add_argument(
            "--logs", required=True, help="folder or archive of event logs"
        )
        subparser.add_argument(
            "--paths", required=True, help="path list for the event logs"
        )
    compact = add_warehouse_command(
        "compact", _run_compact, "merge the fact's loads into large sorted files"
    )
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    retract = add_warehouse_command(
        "retract", _run_retract, "take a wrong load of events back out"
    )
    retract.add_argument("load_no", type=int, help="its number in the table log_loads")
    add_warehouse_command(
        "reports", _run_reports, "show the two standard reports of a built warehouse"
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder with the history and the next delivery")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise its start is shown",
    )
    query.set_defaults(run=_run_query)
    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("playmart").getOrCreate()


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), options.database, options.location)


def _run_refresh(options: argparse.Namespace) -> None:
    refresh_warehouse(
        _warehouse(options), options.songs, options.logs, options.paths, options.strict
    ).show()
    _run_reports(options)


def _run_append(options: argparse.Namespace) -> None:
    apply_delivery(
        _warehouse(options), options.songs, options.logs, options.paths
    ).show()


def _run_maintenance(options: argparse.Namespace) -> None:
    run_upkeep(_warehouse(options), options.songs, options.logs, options.paths).show()


def _run_compact(options: argparse.Namespace) -> None:
    compact_fact(_warehouse(options), options.rows_per_file)


def _run_retract(options: argparse.Namespace) -> None:
    retract_and_report(_warehouse(options), options.load_no).show()


def _run_reports(options: argparse.Namespace) -> None:
    standard_reports(_warehouse(options)).show(_SHOWN_ROWS, truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](_get_spark_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_SHOWN_ROWS)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__}")


if __name__ == "__main__":
    sys.exit(main())
