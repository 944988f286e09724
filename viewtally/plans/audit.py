"""Audit a store for internal consistency, gaps against its source and request coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from viewtally.functions import clock
from viewtally.operators.joins import broadcast_calendar_table
from viewtally.plans.requests import explode_day_slots
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.sources.reports import filter_report_files


def audit_store(fact: DataFrame, ledger: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile fact rows, ledger and reports hour by hour.

    Counts duplicate rows, duplicate (domain, page) keys and invalid rows (a null, or fewer than
    one view), and reports the first inconsistency of each hour as its ``finding``.
    """
    row_counts = fact.groupBy(*HOUR_KEY, *PAGE_KEY, "page_view_count").agg(
        count("*").alias("rows")
    )
    is_valid = (
        col("domain").isNotNull()
        & col("page").isNotNull()
        & (col("page_view_count") > 0)
    )
    key_counts = row_counts.groupBy(*HOUR_KEY, *PAGE_KEY).agg(
        F.sum("rows").alias("rows"),
        count("*").alias("distinct_rows"),
        F.sum(when(is_valid, 0).otherwise(col("rows"))).alias("defective_rows"),
    )
    hourly_counts = key_counts.groupBy(*HOUR_KEY).agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(col("rows") - col("distinct_rows")).alias("repeated_rows"),
        F.sum(col("rows") - 1).alias("repeated_keys"),
        F.sum("defective_rows").alias("defective_rows"),
    )
    in_ledger = col("in_ledger")
    has_report = col("has_report")
    has_rows = col("stored_rows") > 0
    finding = (
        when(has_rows & ~in_ledger, "rows_without_ledger")
        .when(has_report & ~in_ledger, "report_without_ledger")
        .when(~has_rows, "ledger_without_rows")
        .when(~has_report, "ledger_without_report")
        .otherwise("ok")
    )
    hours = _get_hour_states(ledger, published).join(hourly_counts, HOUR_KEY, "full")
    return hours.fillna(0).fillna(False).withColumn("finding", finding)


def find_load_gaps(ledger: DataFrame, source_dumps: DataFrame) -> DataFrame:
    """Find gaps in the ledger and count how many hours of each can be backfilled.

    ``source_dumps`` lists the source's dumps with their number of ``malformed_lines``.
    """
    # The ledger has one row per hour, so the unpartitioned window is bounded by the calendar.
    loaded = ledger.select(clock.epoch_hour().alias("loaded"))
    gaps = loaded.select(
        (col("loaded") + 1).alias("start"),
        lead("loaded").over(Window.orderBy("loaded")).alias("end"),
    ).filter(col("start") < col("end"))
    missing = gaps.withColumn("epoch_hour", explode(sequence("start", col("end") - 1)))
    available = source_dumps.select(
        clock.epoch_hour().alias("epoch_hour"), "malformed_lines"
    )
    malformed = col("malformed_lines")
    return (
        missing.join(available, "epoch_hour", "left")
        .groupBy(
            clock.epoch_hour_to_timestamp("start").alias("gap_start"),
            clock.epoch_hour_to_timestamp("end").alias("gap_end"),
        )
        .agg(
            count("*").cast("int").alias("missing_hours"),
            count_if(malformed == 0).cast("int").alias("loadable_hours"),
            count_if(malformed > 0).cast("int").alias("malformed_hours"),
            count_if(malformed.isNull()).cast("int").alias("absent_hours"),
        )
    )


def request_coverage(
    ranges: DataFrame, fact: DataFrame, ledger: DataFrame, published: DataFrame
) -> DataFrame:
    """Count the loaded hours, reported hours and views of each valid request.

    Requests are joined to prefix sums once per day in their range rather than once per hour.
    """
    traffic = fact.groupBy(*HOUR_KEY).agg(F.sum("page_view_count").alias("views"))
    hours = _get_hour_states(ledger, published).join(traffic, HOUR_KEY, "left")
    measures = {
        "loaded_hours": col("in_ledger").cast("bigint"),
        "reported_hours": col("has_report").cast("bigint"),
        "views": when(col("in_ledger"), zeroifnull("views")).otherwise(0),
    }
    # Element h of each array is the day's total before hour h, for h from 0 to 24.
    prefix_sums = (
        hours.withColumn("edge", explode(sequence(lit(0), lit(clock.HOURS_PER_DAY))))
        .groupBy("date", "edge")
        .agg(
            *(
                F.sum(when(col("hour") < col("edge"), value).otherwise(0)).alias(name)
                for name, value in measures.items()
            )
        )
        .groupBy("date")
        .agg(sort_array(collect_list(struct("edge", *measures))).alias("before"))
    )
    valid_ranges = ranges.filter(col("error").isNull()).select(
        "request_id", "start_ts", "end_ts"
    )
    days = explode_day_slots(valid_ranges, keep_empty=True).join(
        broadcast_calendar_table(prefix_sums), "date", "left"
    )
    upper = get("before", "to_hour")
    lower = get("before", "from_hour")
    return days.groupBy("request_id").agg(
        zeroifnull(F.sum(col("to_hour") - col("from_hour"))).alias("range_hours"),
        *(
            zeroifnull(F.sum(upper[name] - lower[name])).alias(name)
            for name in measures
        ),
    )


def _get_hour_states(ledger: DataFrame, published: DataFrame) -> DataFrame:
    """Return ``in_ledger`` and ``has_report`` for every hour where either is true."""
    loaded = ledger.select(*HOUR_KEY, lit(True).alias("is_load"))
    reported = filter_report_files(published).select(
        *HOUR_KEY, lit(False).alias("is_load")
    )
    return (
        loaded.unionByName(reported)
        .groupBy(*HOUR_KEY)
        .agg(
            bool_or("is_load").alias("in_ledger"),
            bool_or(~col("is_load")).alias("has_report"),
        )
    )
