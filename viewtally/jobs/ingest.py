"""Load dumps from the landing folder into the fact table, each atomically and exactly once."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from viewtally.operators.blacklist import drop_blacklisted
from viewtally.operators.hours import with_hour_totals
from viewtally.operators.pageviews import (
    line_counts,
    filter_well_formed,
    to_fact,
    validate_pageviews,
)
from viewtally.plans.pending import pending_files
from viewtally.schemas import HOUR_KEY, LEDGER_SCHEMA
from viewtally.sources.dumps import UnzippedDumps, list_dumps, unzip_dumps
from viewtally.storage.location import Location
from viewtally.storage.store import Store, writes_store
from viewtally.storage.tables import create_local_df

OUTCOMES_SCHEMA = (
    f"{LEDGER_SCHEMA}, status STRING, total_lines BIGINT, malformed_lines BIGINT"
)

_log = logging.getLogger(__name__)


class MalformedLinePolicy(StrEnum):
    """How to handle a malformed line."""

    REJECT = "reject"
    """Skip the dump that contains the line and load the other dumps."""
    QUARANTINE = "quarantine"
    """Write the line to the quarantine table and load the rest of its dump."""
    FAIL = "fail"
    """Raise :class:`InvalidDumpError` before writing any of the landed dumps."""


class InvalidDumpError(Exception):
    """Raised when a dump is damaged or has malformed lines and the job is configured to fail."""


class LoadOutcome(NamedTuple):
    """The load status and line counts of a single dump."""

    file_name: str
    date: int
    hour: int
    status: str
    total_lines: int
    malformed_lines: int


def ingest(
    store: Store,
    landing: Location | str,
    on_malformed: MalformedLinePolicy = MalformedLinePolicy.REJECT,
) -> DataFrame:
    """Load the dumps in ``landing`` that are not yet in the ledger. See :func:`load_dumps`."""
    return load_dumps(store, landing, list_dumps(store.spark, landing), on_malformed)


@writes_store
def load_dumps(
    store: Store,
    landing: Location | str,
    dumps: DataFrame,
    on_malformed: MalformedLinePolicy = MalformedLinePolicy.REJECT,
) -> DataFrame:
    """Load the given dumps that are not yet in the ledger and return the outcome of each.

    ``status`` is ``loaded``, ``rejected`` (malformed lines) or ``damaged`` (an incomplete
    archive). A loaded dump is recorded in the ledger even if all of its rows are blacklisted.
    The others are not recorded, so the next run fetches them again.
    """
    pending_df = pending_files(dumps, store.ledger.read())
    with judged_dumps(pending_df, landing, MalformedLinePolicy(on_malformed)) as (
        unzipped,
        outcomes,
    ):
        accepted = [dump for dump in outcomes if dump.status == "loaded"]
        if accepted:
            store_dumps(store, unzipped, accepted)
            store.record_loaded(create_local_df(store.spark, OUTCOMES_SCHEMA, accepted))
    return create_local_df(store.spark, OUTCOMES_SCHEMA, outcomes)


@contextmanager
def judged_dumps(
    dumps: DataFrame, landing: Location | str, on_malformed: MalformedLinePolicy
) -> Iterator[tuple[UnzippedDumps, list[LoadOutcome]]]:
    """Unzip the dumps for the duration of the context and validate each, without loading them."""
    files = sorted(dumps.select("file_name", *HOUR_KEY).collect())
    with unzip_dumps(
        dumps.sparkSession, landing, [dump.file_name for dump in files]
    ) as unzipped:
        counts_df = (
            unzipped.lines(sorted(unzipped.intact))
            .groupBy("file_name")
            .agg(*line_counts())
        )
        counts_by_file = {name: counts for name, *counts in counts_df.collect()}
        outcomes = []
        for dump in files:
            total, malformed = counts_by_file.get(dump.file_name, (0, 0))
            rejected = malformed and on_malformed is not MalformedLinePolicy.QUARANTINE
            status = "rejected" if rejected else "loaded"
            status = status if dump.file_name in unzipped.intact else "damaged"
            outcomes.append(LoadOutcome(*dump, status, total, malformed))

        if invalid_dumps := [dump for dump in outcomes if dump.status != "loaded"]:
            message = ", ".join(
                f"{dump.file_name} is {dump.status}" for dump in invalid_dumps
            )
            if on_malformed is MalformedLinePolicy.FAIL:
                raise InvalidDumpError(message)
            _log.warning("Not loading %d dumps: %s.", len(invalid_dumps), message)
        yield unzipped, outcomes


def store_dumps(
    store: Store, unzipped: UnzippedDumps, dumps: Sequence[LoadOutcome]
) -> None:
    """Overwrite the fact and quarantine partitions for the hours of the validated dumps.

    Reading, parsing, filtering and writing run as one stage, in which a large dump is split across
    many tasks. Does not update the ledger.
    """
    partitions = [(dump.date, dump.hour) for dump in dumps]
    malformed_files = [dump.file_name for dump in dumps if dump.malformed_lines]
    _log.info(
        "Storing %d lines of %d dumps.",
        sum(dump.total_lines for dump in dumps),
        len(dumps),
    )

    lines_df = unzipped.lines([dump.file_name for dump in dumps])
    fact_df = to_fact(filter_well_formed(lines_df) if malformed_files else lines_df)
    store.write_fact(
        drop_blacklisted(fact_df, store.blocked_pages(), regroup_by=HOUR_KEY),
        partitions,
    )

    if malformed_files or store.quarantine.location.exists():
        validated_df = validate_pageviews(unzipped.lines(malformed_files))
        store.quarantine.replace_partitions(
            validated_df.filter(col("reject_reason").isNotNull()), partitions
        )


def reconcile_line_counts(store: Store, outcomes: DataFrame) -> DataFrame:
    """Reconcile load outcomes with the data currently stored for their hours.

    Adds ``stored_rows``, ``stored_views``, ``quarantined_lines``, ``in_ledger`` and
    ``blacklisted_lines``, derived as a loaded dump's total lines minus those stored or quarantined.
    """
    partitions = store.fact.partitions_of(outcomes)
    quarantined_df = (
        store.quarantine.read(partitions)
        .groupBy(*HOUR_KEY)
        .agg(count("*").alias("quarantined_lines"))
    )
    ledger_df = store.ledger.read().select("file_name", lit(True).alias("in_ledger"))
    remainder = col("total_lines") - col("quarantined_lines") - col("stored_rows")
    return (
        with_hour_totals(
            outcomes, store.fact.read(partitions), "stored_rows", "stored_views"
        )
        .join(quarantined_df, HOUR_KEY, "left")
        .join(ledger_df, "file_name", "left")
        .fillna({"quarantined_lines": 0, "in_ledger": False})
        .withColumn(
            "blacklisted_lines", when(col("status") == "loaded", remainder).otherwise(0)
        )
    )


def describe_ledger(store: Store, outcomes: DataFrame) -> DataFrame:
    """Return the ledger with hourly row and view counts, flagging dumps loaded in ``outcomes``."""
    load_flags_df = outcomes.select(
        "file_name", (col("status") == "loaded").alias("newly_loaded")
    )
    ledger_df = (
        store.ledger.read().join(load_flags_df, "file_name", "left").fillna(False)
    )
    return with_hour_totals(ledger_df, store.fact.read(), "stored_rows", "stored_views")
