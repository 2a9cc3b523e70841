"""Command line: run the discovery job, a single report or a streaming job, or list the reports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from keyscout import plans
from keyscout.config import Selection
from keyscout.operators.matching import MatchRule
from keyscout.plans.discovery import LOOKUPS_TABLE, run_discovery
from keyscout.schemas import INPUT_SCHEMAS, RELATIONSHIPS_SCHEMA
from keyscout.session import build_session
from keyscout.sources.jdbc import DIALECTS, Database
from keyscout.sources.tables import replace_table, table_location
from keyscout.streaming import backfills, measurements, records
from keyscout.streaming.runner import read_parquet_stream, run_available

# Maps each streaming job name to its function and the input table that defines its source schema.
STREAMS = {
    "profile": (measurements.keep_profile_current, "staged_profiles"),
    "classes": (measurements.keep_classes_current, "staged_profiles"),
    "key-counts": (records.count_key_values, "source_records"),
    "landing": (records.land_records, "source_records"),
    "activity": (records.count_table_activity, "source_records"),
    "unresolved-codes": (records.watch_unresolved_codes, "source_records"),
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports by name. A report is a public function that requires only `spark` and `data_dir`."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in [*modules, backfills]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_report(name, function)
    }


def _is_report(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not name.startswith("_")


def _list(_: argparse.Namespace) -> None:
    lines = (
        f"{name:30}{inspect.getdoc(report).splitlines()[0]}\n"
        for name, report in sorted(discover_reports().items())
    )
    print("".join(lines), end="")


def _databases(path: str) -> list[Database]:
    """Read a JSON file that maps each database's name to its JDBC options, `dialect` and `count_in_source`."""
    databases = []
    for name, options in json.loads(Path(path).read_text("utf-8")).items():
        dialect = DIALECTS[options.pop("dialect", "standard")]
        count_in_source = options.pop("count_in_source", False)
        databases.append(
            Database(name, options, dialect, count_in_source=count_in_source)
        )
    return databases


def _discover(options: argparse.Namespace) -> None:
    spark = build_session()
    allowed_databases = options.allow and tuple(options.allow)
    run_discovery(
        spark,
        options.input,
        options.output,
        options.run_time,
        selection=Selection(
            enabled_only=options.enabled_only, allowed_databases=allowed_databases
        ),
        match_rule=MatchRule(options.scope),
        databases=options.databases,
        notify=None if options.notify == "none" else options.notify,
        reset=options.reset,
        publish_as=options.publish_as,
        keep_log=options.keep_log,
    )
    print(table_location(spark, f"{options.output}/{LOOKUPS_TABLE}"))


def _report(options: argparse.Namespace) -> None:
    spark = build_session()
    report = discover_reports()[options.name]
    kwargs = {"output_dir": options.output, "run_time": options.run_time}
    parameters = inspect.signature(report).parameters
    result_df = report(
        spark,
        options.input,
        **{name: value for name, value in kwargs.items() if name in parameters},
    )
    if options.output:
        table_path = f"{options.output}/{options.name}"
        replace_table(result_df, table_path)
        print(table_location(spark, table_path))
    else:
        result_df.show(truncate=False)


def _stream(options: argparse.Namespace) -> None:
    spark, (job, source) = build_session(), STREAMS[options.job]
    if job is records.watch_unresolved_codes:
        if not options.relationships:
            raise SystemExit(f"the job {options.job} needs --relationships")
        job = partial(
            job,
            relationships=spark.read.schema(RELATIONSHIPS_SCHEMA).parquet(
                options.relationships
            ),
        )
    run_available(
        spark,
        job(
            read_parquet_stream(spark, options.inbox, INPUT_SCHEMAS[source]),
            output_dir=options.output,
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyscout", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the reports").set_defaults(command=_list)

    discover = subparsers.add_parser(
        "discover", help="run discovery from the registry to the published lookups"
    )
    discover.set_defaults(command=_discover)
    discover.add_argument(
        "--output",
        required=True,
        help="folder for the profile and the published tables",
    )
    discover.add_argument(
        "--allow",
        nargs="+",
        metavar="DATABASE",
        help="allow-list, in place of the input table",
    )
    discover.add_argument(
        "--databases",
        type=_databases,
        metavar="FILE",
        help="profile these live databases (JSON)",
    )
    discover.add_argument(
        "--enabled-only",
        action="store_true",
        help="pass over feeds that are not enabled",
    )
    discover.add_argument(
        "--scope",
        choices=["schema", "database"],
        default="schema",
        help="where to look for keys",
    )
    discover.add_argument(
        "--notify",
        choices=["alert", "report", "none"],
        default="alert",
        help="how to audit",
    )
    discover.add_argument(
        "--reset", action="store_true", help="drop the previous result first"
    )
    discover.add_argument(
        "--publish-as",
        metavar="NAME",
        help="catalog name under which anyone can read the result",
    )
    discover.add_argument(
        "--keep-log",
        action="store_true",
        help="store the run's events as the table run_log",
    )

    report = subparsers.add_parser("report", help="run one report")
    report.set_defaults(command=_report)
    report.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="NAME",
        help="a name from `keyscout list`",
    )
    report.add_argument(
        "--output",
        help="folder in which to store the result; without it the first rows are shown",
    )

    stream = subparsers.add_parser(
        "stream", help="resume a streaming job, work off the new files and stop"
    )
    stream.set_defaults(command=_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output",
        required=True,
        help="the job's own folder for its tables, state and progress",
    )
    stream.add_argument(
        "--relationships", help="Parquet table of curated links, for unresolved-codes"
    )

    for subparser in (discover, report):
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="ISO time; default: now",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keyscout").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
