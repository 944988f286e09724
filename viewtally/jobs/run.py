"""End-to-end pipeline: resolve requests, load missing hours and write missing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from viewtally.jobs.ingest import MalformedLinePolicy, load_dumps
from viewtally.jobs.prepare import prepare_store
from viewtally.jobs.publish import ReportBuilder, write_missing_reports
from viewtally.operators.pageviews import with_file_hour
from viewtally.operators.reports import top_pages_per_domain
from viewtally.plans.pending import (
    DUMPS_PER_BATCH,
    dump_manifest,
    split_into_batches,
    pending_files,
)
from viewtally.plans.requests import requested_hours, resolve_ranges
from viewtally.schemas import HOUR_KEY
from viewtally.sources.dumps import list_dumps
from viewtally.sources.fetch import FetchPolicy, fetch_dumps, resolve_source_url
from viewtally.sources.reports import filter_report_files, read_reports
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize, get_checkpoint_folder
from viewtally.storage.store import Store
from viewtally.storage.tables import create_local_df

_STATUS_COLUMNS = ("file_name", "status")


def run_reports(
    requests: DataFrame,
    source: Location | str,
    store: Store,
    *,
    blacklist_file: Location | str | None = None,
    form: ReportBuilder = top_pages_per_domain,
    on_malformed: MalformedLinePolicy = MalformedLinePolicy.REJECT,
    fetch_policy: FetchPolicy = FetchPolicy(),
    dumps_per_wave: int = DUMPS_PER_BATCH,
) -> DataFrame:
    """Process a table of requests and return the load and report status of each requested hour.

    Invalid requests are written to ``store.refused_requests`` with the reason. Dumps not in the
    ledger are fetched from ``source``, a URL or a folder. The first pass checks for all of them and
    downloads the first batch, so missing dumps share their retry delays regardless of range length.
    Later batches include only dumps that exist. Each batch has its own temporary landing folder,
    commit and reports, so a multi-year backfill uses bounded scratch space and is resumable.
    Rerunning the same requests loads and writes nothing.

    ``load_status`` is ``already_loaded``, ``loaded``, or the reason the hour was not loaded:
    ``missing``, ``failed``, ``damaged`` or ``rejected``. ``report_status`` is ``exists``,
    ``written``, ``not_loaded`` or ``archived``. ``report_rows`` and ``report_views`` are the totals
    of a newly written report.
    """
    spark, load_statuses = store.spark, []

    def process_batch(
        manifest: DataFrame, max_downloads: int | None = None
    ) -> DataFrame:
        with get_checkpoint_folder(spark).temporary_folder("fetched") as landing:
            fetch_results_df = fetch_dumps(
                manifest, landing, fetch_policy, max_downloads
            )
            for dumps_df in split_into_batches(
                list_dumps(spark, landing), dumps_per_wave
            ):
                outcomes_df = load_dumps(store, landing, dumps_df, on_malformed)
                load_statuses.extend(outcomes_df.select(*_STATUS_COLUMNS).collect())
        write_missing_reports(store, requested_df, form)
        return fetch_results_df.select(*_STATUS_COLUMNS).filter(
            col("status") != "fetched"
        )

    with store.lease.held():
        prepare_store(store, blacklist_file)
        ranges_df = materialize(resolve_ranges(requests))
        store.refused_requests.append_new(
            ranges_df.filter(isnotnull("error")), ["request_id"]
        )
        requested_df, existing_reports = (
            materialize(requested_hours(ranges_df)),
            store.report_files(),
        )

        source_url = resolve_source_url(spark, source)
        is_waiting = col("status") == "waiting"
        pending_df = pending_files(
            dump_manifest(requested_df, source_url), store.ledger.read()
        )
        unfetched_df = process_batch(pending_df, dumps_per_wave)
        for batch_df in split_into_batches(
            with_file_hour(unfetched_df.filter(is_waiting)), dumps_per_wave
        ):
            load_statuses += process_batch(
                dump_manifest(batch_df, source_url)
            ).collect()
        new_reports = store.report_files().join(
            existing_reports, "file_name", "left_anti"
        )

    status_df = unfetched_df.filter(~is_waiting).union(
        create_local_df(spark, unfetched_df.schema.toDDL(), load_statuses)
    )
    status_df = with_file_hour(status_df).select(
        *HOUR_KEY, col("status").alias("load_status")
    )
    hours_df = requested_df.join(status_df, HOUR_KEY, "left").fillna(
        {"load_status": "already_loaded"}
    )
    existing_reports = filter_report_files(existing_reports)
    new_reports = filter_report_files(new_reports)
    return _get_report_statuses(hours_df, existing_reports, new_reports, store.reports)


def _get_report_statuses(
    hours: DataFrame,
    existing_reports: DataFrame,
    new_reports: DataFrame,
    folder: Location,
) -> DataFrame:
    totals_df = (
        read_reports(new_reports, folder)
        .groupBy(*HOUR_KEY)
        .agg(
            count("*").alias("report_rows"),
            F.sum("total_page_count").alias("report_views"),
        )
    )
    written_df = new_reports.join(totals_df, HOUR_KEY, "left").fillna(0)
    reports_df = written_df.withColumn("state", lit("written")).unionByName(
        existing_reports.withColumn("state", lit("exists")), allowMissingColumns=True
    )
    # A loaded hour has no report only if the retention job has deleted its hourly rows.
    archived_status = when(col("load_status") == "already_loaded", "archived")
    status = coalesce("state", archived_status, lit("not_loaded"))
    return hours.join(reports_df, HOUR_KEY, "left").select(
        *HOUR_KEY,
        "load_status",
        status.alias("report_status"),
        "report_rows",
        "report_views",
    )
