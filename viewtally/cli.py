"""Command-line interface with one subcommand per job, each printing or saving its result."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtally import catalog, schemas
from viewtally.jobs.blacklist import merge_blacklist_edition, purge_blacklisted_pages
from viewtally.jobs.corrections import reload_corrected_hours
from viewtally.jobs.ingest import MalformedLinePolicy, InvalidDumpError, ingest
from viewtally.jobs.outcomes import RunFailedError, serve_requests
from viewtally.jobs.prepare import import_tables, prepare_store
from viewtally.jobs.publish import (
    ReportBuilder,
    refresh_stale_reports,
    republish_reports,
)
from viewtally.jobs.restore import restore_unblocked_pages
from viewtally.jobs.retention import HOURLY_RETENTION_DAYS, archive_old_hours
from viewtally.operators.ranking import REPORT_SIZE
from viewtally.operators.reports import limit_by_domain_desc, top_pages_per_domain
from viewtally.plans.audit import audit_store
from viewtally.plans.pending import plan_pending_work
from viewtally.plans.requests import (
    requested_hours,
    resolve_ranges,
    create_single_request,
)
from viewtally.session import build_session
from viewtally.sources.blacklist import read_blacklist
from viewtally.sources.fetch import FetchPolicy
from viewtally.sources.snapshot import Snapshot
from viewtally.storage.lease import StoreBusyError
from viewtally.storage.publication import publish_store_tables
from viewtally.storage.store import Store
from viewtally.storage.tables import create_local_df
from viewtally.streaming.ingest import stream_ingest

_REPORT_BUILDERS = {"per-domain": top_pages_per_domain, "short": limit_by_domain_desc}

_OPTIONS = {
    "--store": {"required": True, "help": "root folder of the store"},
    "--source": {
        "required": True,
        "help": "web address or folder that publishes the dumps",
    },
    "--landing": {"required": True, "help": "folder of landed dumps"},
    "--snapshot": {"required": True, "help": "folder of Parquet tables"},
    "--request": {"help": "one request as JSON; by default the last 24 hours"},
    "--requests": {"help": "Parquet table of requests, instead of --request"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time of --request; by default the present",
    },
    "--blacklist": {"help": "text file that fills the blacklist while it is empty"},
    "--on-malformed": {
        "choices": list(MalformedLinePolicy),
        "default": MalformedLinePolicy.REJECT,
    },
    "--form": {
        "choices": _REPORT_BUILDERS,
        "default": "per-domain",
        "help": "which rows a report holds",
    },
    "--top": {
        "type": int,
        "default": REPORT_SIZE,
        "help": "length of a report's lists",
    },
    "--republish": {
        "action": "store_true",
        "help": "also rewrite the changed hours' reports",
    },
    "--attempts": {"type": int, "default": FetchPolicy.attempts},
    "--wait-seconds": {"type": float, "default": FetchPolicy.wait_seconds},
    "--connections": {"type": int, "default": FetchPolicy.connections},
    "--every": {
        "help": "keep running with a batch every such interval, such as '5 minutes'"
    },
    "--days": {
        "type": int,
        "default": HOURLY_RETENTION_DAYS,
        "help": "dates that keep their hourly rows",
    },
    "file": {"help": "text file of the new edition"},
    "statement": {
        "help": "Spark SQL over main_page_view, file_track and blacklist_domains"
    },
    "analysis": {
        "choices": catalog.ANALYSES,
        "metavar": "ANALYSIS",
        "help": "%(choices)s",
    },
    "query": {"choices": catalog.QUERIES, "metavar": "QUERY", "help": "%(choices)s"},
}
_REQUEST_OPTIONS = ["--request", "--requests", "--now"]
_LOAD_OPTIONS = ["--blacklist", "--on-malformed"]
_REPORT_OPTIONS = ["--form", "--top"]
_FETCH_OPTIONS = ["--attempts", "--wait-seconds", "--connections"]


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch and load the requested hours and write their reports."""
    return serve_requests(
        _load_requests(spark, args),
        args.source,
        Store(spark, args.store),
        blacklist_file=args.blacklist,
        form=_get_report_builder(args),
        on_malformed=args.on_malformed,
        fetch_policy=_build_fetch_policy(args),
    ).orderBy(*schemas.HOUR_KEY)


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what a run would fetch and write."""
    store = Store(spark, args.store)
    hours = requested_hours(resolve_ranges(_load_requests(spark, args)))
    return plan_pending_work(
        hours, args.source, store.ledger.read(), store.report_files()
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new dumps from a folder."""
    store = Store(spark, args.store)
    prepare_store(store, args.blacklist)
    return ingest(store, args.landing, args.on_malformed)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load dumps as they land in a folder."""
    store = Store(spark, args.store)
    prepare_store(store, args.blacklist)
    return stream_ingest(store, args.landing, args.on_malformed, args.every)


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite loaded hours with their corrected dumps."""
    store = _open_existing_store(spark, args)
    hours = reload_corrected_hours(store, args.landing)
    if args.republish:
        republish_reports(store, _get_report_builder(args))
    return hours


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite reports that were published empty before their hour was loaded."""
    return refresh_stale_reports(
        _open_existing_store(spark, args), _get_report_builder(args)
    )


def _blacklist(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the blacklist to a new edition."""
    return merge_blacklist_edition(
        _open_existing_store(spark, args), read_blacklist(spark, args.file)
    )


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete blacklisted pages from stored history."""
    store = _open_existing_store(spark, args)
    hours = purge_blacklisted_pages(store)
    if args.republish:
        republish_reports(store, _get_report_builder(args))
    return hours


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill history from the source for pages that are no longer blacklisted."""
    store = _open_existing_store(spark, args)
    hours = restore_unblocked_pages(store, args.source, _build_fetch_policy(args))
    if args.republish:
        republish_reports(store, _get_report_builder(args))
    return hours


def _republish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the reports for hours changed by a reload, purge or restore."""
    return republish_reports(
        _open_existing_store(spark, args), _get_report_builder(args)
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write view definitions that let external tools read the store."""
    scripts = publish_store_tables(_open_existing_store(spark, args))
    rows = [(dialect, script.uri) for dialect, script in scripts.items()]
    return create_local_df(spark, "dialect STRING, script STRING", rows)


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll up old hourly rows into daily totals."""
    return archive_old_hours(_open_existing_store(spark, args), args.days)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile fact table, ledger and reports for the hours that are not archived."""
    store = _open_existing_store(spark, args)
    findings = audit_store(store.fact.read(), store.ledger.read(), store.report_files())
    return findings.join(store.archive.hours.read(), schemas.HOUR_KEY, "left_anti")


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a snapshot's fact table, ledger and blacklist into a store."""
    snapshot = Snapshot(spark, args.snapshot)
    store = Store(spark, args.store)
    return import_tables(
        store, snapshot.fact, snapshot.ledger, snapshot.blacklist
    ).ledger.read()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a store with Spark SQL."""
    _open_existing_store(spark, args).create_views()
    return spark.sql(args.statement)


def _analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis or a model on a store."""
    store = _open_existing_store(spark, args)
    analysis = catalog.ANALYSES[args.analysis]
    table_readers = {
        "fact": store.rows,
        "ledger": store.live_ledger,
        "blacklist": store.blacklist.read,
    }
    params = inspect.signature(analysis).parameters
    return analysis(
        **{name: read() for name, read in table_readers.items() if name in params}
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query on a snapshot."""
    return catalog.QUERIES[args.query](spark, args.snapshot)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame], list[str]]
] = {
    "run": (
        _run,
        [
            "--store",
            "--source",
            *_REQUEST_OPTIONS,
            *_LOAD_OPTIONS,
            *_REPORT_OPTIONS,
            *_FETCH_OPTIONS,
        ],
    ),
    "plan": (_plan, ["--store", "--source", *_REQUEST_OPTIONS]),
    "ingest": (_ingest, ["--store", "--landing", *_LOAD_OPTIONS]),
    "watch": (_watch, ["--store", "--landing", *_LOAD_OPTIONS, "--every"]),
    "reload": (_reload, ["--store", "--landing", "--republish", *_REPORT_OPTIONS]),
    "refresh": (_refresh, ["--store", *_REPORT_OPTIONS]),
    "blacklist": (_blacklist, ["--store", "file"]),
    "purge": (_purge, ["--store", "--republish", *_REPORT_OPTIONS]),
    "restore": (
        _restore,
        ["--store", "--source", "--republish", *_REPORT_OPTIONS, *_FETCH_OPTIONS],
    ),
    "republish": (_republish, ["--store", *_REPORT_OPTIONS]),
    "publish": (_publish, ["--store"]),
    "archive": (_archive, ["--store", "--days"]),
    "audit": (_audit, ["--store"]),
    "import": (_import, ["--store", "--snapshot"]),
    "sql": (_sql, ["--store", "statement"]),
    "analyze": (_analyze, ["--store", "analysis"]),
    "query": (_query, ["--snapshot", "query"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewtally").setLevel(logging.INFO)
    try:
        _output_result(args.handler(spark or build_session(), args), args)
    except RunFailedError as error:
        _output_result(error.hours.orderBy(*schemas.HOUR_KEY), args)
        raise SystemExit(f"The run failed for {error}.") from error
    except (StoreBusyError, InvalidDumpError) as error:
        raise SystemExit(str(error)) from error


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="viewtally", description="Hourly page-view reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--out", help="save the result in this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=48, help="rows to print without --out"
        )
    return parser


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.ledger.location.exists():
        raise SystemExit(f"There is no store at {store.root}.")
    return store


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.requests and (args.request or args.now):
        raise SystemExit("--requests cannot be combined with --request or --now.")
    if args.requests:
        return spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests)
    request = create_single_request(spark, args.request, args.now)
    if error := resolve_ranges(request).first().error:
        raise SystemExit(f"The request is refused: {error}.")
    return request


def _build_fetch_policy(args: Namespace) -> FetchPolicy:
    return FetchPolicy(args.attempts, args.wait_seconds, connections=args.connections)


def _get_report_builder(args: Namespace) -> ReportBuilder:
    return partial(_REPORT_BUILDERS[args.form], k=args.top)
