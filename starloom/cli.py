"""The command line: ``python -m starloom COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starloom.maintenance.compaction import TARGET_FILE_BYTES, compact_partitions
from starloom.maintenance.corrections import correct_facts
from starloom.maintenance.recovery import recover_quarantined
from starloom.maintenance.retention import expire_before
from starloom.plans.batch import load_json_folder, load_staged
from starloom.plans.failures import failed_runs
from starloom.plans.feed import load_feed
from starloom.plans.steps import LoadError, LoadOptions
from starloom.registry import discover_jobs
from starloom.schema import FEED_FIELDS
from starloom.session import build_session
from starloom.sources.feed import build_feed_requests
from starloom.sources.landing import read_json_batches
from starloom.streaming.landing import archive_files, load_landed_batches
from starloom.streaming.polling import poll_feed, make_request_factory
from starloom.warehouse import catalog
from starloom.warehouse.store import Warehouse

_MAX_DISPLAY_ROWS = 50
_JOB_PARAMETERS = {
    "target": (str, "where a repair, model or stream keeps what it writes"),
    "held_out_from": (
        date.fromisoformat,
        "the first day that a model does not learn from",
    ),
    "first_day": (date.fromisoformat, "the first day that a retention period keeps"),
    "start": (
        datetime.fromisoformat,
        "start of a time range, such as 2025-07-07T12:00+00:00",
    ),
    "end": (datetime.fromisoformat, "end of a time range, not included"),
}


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        args.strict,
        args.unique_keys,
        args.delimited_keys,
        json_keys=dict(args.json_key),
    )


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse, or complete an existing one."""
    warehouse = Warehouse.create(spark, args.warehouse)
    if args.source:
        print(json.dumps(catalog.import_tables(warehouse, args.source)))
    if args.namespace:
        catalog.declare(warehouse, args.namespace)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON files as one batch."""
    print(
        json.dumps(
            load_json_folder(
                Warehouse(spark, args.warehouse), args.folder, _build_load_options(args)
            ).written
        )
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the batch in the staging table again, to finish a load that failed."""
    print(
        json.dumps(
            load_staged(
                Warehouse(spark, args.warehouse), options=_build_load_options(args)
            ).written
        )
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined events whose time is in ISO 8601 form."""
    print(
        json.dumps(
            recover_quarantined(
                Warehouse(spark, args.warehouse), _build_load_options(args)
            ).written
        )
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ask feed addresses once and load the answers. Exits with 1 if any run failed."""
    report = load_feed(
        Warehouse(spark, args.warehouse),
        build_feed_requests(spark, args.addresses),
        _build_load_options(args),
    )
    failed = ~F.col("status").isin("loaded", "empty")
    report.orderBy(failed.desc(), "response_id").show(_MAX_DISPLAY_ROWS)
    return 0 if report.filter(failed).isEmpty() else 1


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask feed addresses again and again, and load every answer."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = make_request_factory(spark, args.addresses)
    poll_feed(
        warehouse,
        requests,
        args.checkpoint,
        _build_load_options(args),
        every=args.every,
    ).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the batches that land in a folder, and perhaps move their files away afterwards."""
    warehouse = Warehouse(spark, args.warehouse)
    moves = args.move_to or ()
    load_landed_batches(
        warehouse,
        args.landing,
        args.checkpoint,
        _build_load_options(args),
        args.every,
        *moves,
    ).awaitTermination()


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the records of landed files and move the files away."""
    archive_files(
        spark, args.landing, args.target, dict(args.json_key), args.every
    ).awaitTermination()


def _failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest feed runs that failed, and why."""
    runs = failed_runs(Warehouse(spark, args.warehouse)).drop("body", "event_ids")
    runs.orderBy(F.desc("fetched_at")).show(_MAX_DISPLAY_ROWS, truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite days of the fact table as few, clustered files; by default all that several loads have written to."""
    days = compact_partitions(
        Warehouse(spark, args.warehouse), args.days or None, args.file_bytes
    )
    print(json.dumps(sorted(map(str, days))))


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct stored facts by the records in a folder of JSON files."""
    staged = LoadOptions().clean(
        read_json_batches(spark, args.folder, dict(args.json_key))
    )
    changed = correct_facts(Warehouse(spark, args.warehouse), staged)
    print(json.dumps(dict(changed.groupBy("action").count().collect())))


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take out the facts before a day, and the users and addresses that are left without any."""
    print(
        json.dumps(
            expire_before(Warehouse(spark, args.warehouse), args.first_day), default=str
        )
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a warehouse or another folder of tables."""
    job = discover_jobs()[args.job]
    given = {name: value for name in _JOB_PARAMETERS if (value := getattr(args, name))}
    if unwanted := [
        name for name in given if name not in inspect.signature(job).parameters
    ]:
        raise SystemExit(f"{args.job} takes no {', '.join(unwanted)}")
    result = job(spark, args.folder, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _json_key(text: str) -> tuple[str, str]:
    field, _, key = text.partition("=")
    if field not in FEED_FIELDS or not key:
        raise argparse.ArgumentTypeError(
            f"expected FIELD=KEY, where FIELD is one of {', '.join(FEED_FIELDS)}"
        )
    return field, key


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Load and analyse ad-banner events on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(action, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        return added

    init = command(_init, "warehouse")
    init.add_argument(
        "--from",
        dest="source",
        metavar="FOLDER",
        help="copy in the tables of this folder",
    )
    init.add_argument("--namespace", help="declare the tables in the session's catalog")

    load = command(_load, "warehouse", "folder")
    resume = command(_resume, "warehouse")
    fetch = command(_fetch, "warehouse")
    poll = command(_poll, "warehouse", "checkpoint")
    watch = command(_watch, "warehouse", "landing", "checkpoint")
    archive = command(_archive, "landing", "target")
    loads = (load, resume, command(_recover, "warehouse"), fetch, poll, watch)
    for each in loads:
        each.add_argument(
            "--strict",
            action=argparse.BooleanOptionalAction,
            default=each in (fetch, poll),
            help="load no facts of a batch that has a malformed time (default: %(default)s)",
        )
        each.add_argument(
            "--unique-keys",
            action="store_true",
            help="add one row per new member and event",
        )
        each.add_argument(
            "--delimited-keys",
            action="store_true",
            help="give new banners keys that cannot collide",
        )
    command(_failures, "warehouse")
    command(_expire, "warehouse").add_argument(
        "first_day", type=date.fromisoformat, help="the first day to keep"
    )
    compact = command(_compact, "warehouse")
    compact.add_argument("days", nargs="*", type=date.fromisoformat)
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size to aim for (default: %(default)s)",
    )
    watch.add_argument(
        "--move-to",
        nargs=2,
        metavar=("ARCHIVE", "REJECTED"),
        help="for loaded and unreadable files",
    )
    for each in (*loads, archive, command(_correct, "warehouse", "folder")):
        each.add_argument(
            "--json-key",
            type=_json_key,
            action="append",
            default=[],
            metavar="FIELD=KEY",
            help="read a field from a JSON key of another name",
        )
    for each in (fetch, poll):
        each.add_argument("addresses", nargs="+")
    poll.add_argument(
        "--every", default="1 minute", help="time between polls (default: %(default)s)"
    )
    for each in (watch, archive):
        each.add_argument(
            "--every", help="keep running and look this often, such as '1 minute'"
        )

    run = command(_run)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("folder")
    run.add_argument(
        "--output",
        metavar="PATH",
        help="write the result as Parquet instead of showing its start",
    )
    for name, (parse, purpose) in _JOB_PARAMETERS.items():
        run.add_argument(f"--{name.replace('_', '-')}", type=parse, help=purpose)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        return (
            args.action(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except (LoadError, FileNotFoundError) as failure:
        print(failure, file=sys.stderr)
        return 1
