"""Report the outcome of each request to the caller so that a run never fails silently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from viewtally.functions.names import dump_name
from viewtally.jobs.run import run_reports
from viewtally.plans.outcomes import FAILURE_STATUSES, request_outcomes
from viewtally.plans.requests import requested_hours, resolve_ranges
from viewtally.schemas import HOUR_KEY
from viewtally.storage.location import Location
from viewtally.storage.store import Store


class RunFailedError(Exception):
    """Raised when some dumps were unreachable or invalid. All other hours were loaded and reported.

    ``dumps`` maps each failed dump's file name to its status, and ``hours`` is the run's result.
    """

    def __init__(self, dumps: dict[str, str], hours: DataFrame):
        super().__init__(
            ", ".join(f"{name}: {status}" for name, status in sorted(dumps.items()))
        )
        self.dumps, self.hours = dumps, hours


def serve_requests(
    requests: DataFrame, source: Location | str, store: Store, **options
) -> DataFrame:
    """Call :func:`run_reports`, record each request's outcome and raise if any dump failed.

    Outcomes are published as a new version of ``store.request_outcomes`` even if the run aborts,
    in which case hours not yet loaded count as unreachable. A dump that is missing at the source is
    not a failure. :class:`RunFailedError` lists every dump that did fail.
    """
    ranges_df = resolve_ranges(requests)
    with store.lease.held():
        try:
            hours_df = run_reports(requests, source, store, **options)
        except Exception:
            status = when(isnull("file_name"), "failed").otherwise("already_loaded")
            requested_df = requested_hours(ranges_df).join(
                store.ledger.read(), HOUR_KEY, "left"
            )
            _write_request_outcomes(
                store, ranges_df, requested_df.withColumn("load_status", status)
            )
            raise
        _write_request_outcomes(store, ranges_df, hours_df)
    failed_df = hours_df.filter(col("load_status").isin(*FAILURE_STATUSES)).select(
        dump_name(), "load_status"
    )
    if failed_dumps := dict(failed_df.collect()):
        raise RunFailedError(failed_dumps, hours_df)
    return hours_df


def _write_request_outcomes(store: Store, ranges: DataFrame, hours: DataFrame) -> None:
    store.lease.confirm()
    store.request_outcomes.publish(request_outcomes(ranges, hours))
