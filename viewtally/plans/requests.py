"""Parse run requests and resolve them to hour ranges.

A request is a JSON object with none or all of ``start_date``, ``end_date`` (YYYYMMDD),
``start_hour`` and ``end_hour`` (0 to 23), as numbers or strings. Its range includes the start hour
and excludes the end hour. With no fields, it defaults to the 24 full hours before the request time.
"""

import time
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
)

from viewtally.functions import clock
from viewtally.functions.clock import HOURS_PER_DAY
from viewtally.schemas import HOUR_KEY

DEFAULT_RANGE_HOURS = 24

_FIELDS = ["start_date", "end_date", "start_hour", "end_hour"]
_DATE_REGEX = rf"\A{clock.DATE_PATTERN}\z"
_HOUR_REGEX = r"\A([01]?[0-9]|2[0-3])\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def create_single_request(
    spark: SparkSession, conf: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Create a single-row DataFrame for a request made at ``now``.

    ``now`` defaults to the current time. Naive datetimes are treated as UTC.
    """
    now = now or datetime.now(UTC)
    if now.tzinfo:
        now = now.astimezone(UTC).replace(tzinfo=None)
    return spark.range(1, numPartitions=1).select(
        lit(time.time_ns()).alias("request_id"),
        lit(now.isoformat()).cast("timestamp_ntz").alias("requested_at"),
        lit(conf).cast("string").alias("conf"),
    )


def resolve_ranges(requests: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts`` to valid requests and an ``error`` to invalid ones.

    Errors are checked in this order: ``bad_json``, ``missing_field``, ``bad_date``, ``bad_hour``.
    An empty or reversed range is valid but covers no hours.
    """
    fields = col("_fields")
    start_date, end_date, start_hour, end_hour = (fields[name] for name in _FIELDS)
    error = (
        when(fields.isNull(), "bad_json")
        .when(coalesce(start_date, end_date, start_hour, end_hour).isNull(), None)
        .when(
            concat(start_date, end_date, start_hour, end_hour).isNull(), "missing_field"
        )
        .when(
            ~(start_date.rlike(_DATE_REGEX) & end_date.rlike(_DATE_REGEX)), "bad_date"
        )
        .when(
            ~(start_hour.rlike(_HOUR_REGEX) & end_hour.rlike(_HOUR_REGEX)), "bad_hour"
        )
    )

    def resolve_bound(date: Column, hour: Column, default: Column) -> Column:
        epoch_hour = clock.epoch_hour(date.try_cast("int"), hour.try_cast("int"))
        return when(
            col("error").isNull(),
            clock.epoch_hour_to_timestamp(coalesce(epoch_hour, default)),
        )

    now = clock.timestamp_to_epoch_hour("requested_at")
    return (
        _with_fields(requests)
        .withColumn("error", error)
        .select(
            *requests.columns,
            resolve_bound(start_date, start_hour, now - DEFAULT_RANGE_HOURS).alias(
                "start_ts"
            ),
            resolve_bound(end_date, end_hour, now).alias("end_ts"),
            "error",
        )
    )


def _with_fields(requests: DataFrame) -> DataFrame:
    """Parse ``conf`` into the string struct ``_fields``; null if it is not a single JSON object."""
    conf = coalesce("conf", lit("{}"))
    # The JSON parser reads the number -0 as "0", a valid hour. Use -1 so it fails validation.
    conf = regexp_replace(conf, "-0(?![0-9])", "-1")
    # The parser also ignores trailing content after the first value. To detect it, parse a
    # two-element array of the request and its digest, which the request itself cannot forge.
    digest = md5(conf)
    wrapped = concat(lit("["), conf, lit(',{"digest":"'), digest, lit('"}]'))
    element_schema = ", ".join(f"{name}: STRING" for name in [*_FIELDS, "digest"])
    parsed = from_json(
        wrapped, f"ARRAY<STRUCT<{element_schema}>>", _STRICT_JSON_OPTIONS
    )
    is_fully_parsed = (size("_parsed") == 2) & (
        get("_parsed", 1)["digest"] == col("_digest")
    )
    # Use a generator expression so downstream filters do not re-parse the JSON for each field.
    parsed_cols = inline(
        array(struct(parsed.alias("_parsed"), digest.alias("_digest")))
    )
    return requests.select("*", parsed_cols).withColumn(
        "_fields", when(is_fully_parsed, get("_parsed", 0))
    )


def explode_day_slots(ranges: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each resolved range into one row per ``date``, covering ``[from_hour, to_hour)``.

    Splitting by day first avoids building one huge array for a multi-year range. With
    ``keep_empty``, a range that covers no hours produces one row with null slot columns.
    """
    start = col("_start")
    end = col("_end")
    day = col("_day")
    days = when(
        start < end,
        sequence(
            clock.epoch_hour_to_epoch_day(start), clock.epoch_hour_to_epoch_day(end - 1)
        ),
    )
    bounds = {
        "_start": clock.timestamp_to_epoch_hour("start_ts"),
        "_end": clock.timestamp_to_epoch_hour("end_ts"),
    }
    day_start = day * HOURS_PER_DAY
    return (
        ranges.withColumns(bounds)
        .withColumn("_day", explode_outer(days) if keep_empty else explode(days))
        .select(
            *ranges.columns,
            clock.epoch_day_to_date(day).alias("date"),
            (greatest(start, day_start) - day_start).alias("from_hour"),
            (least(end, day_start + HOURS_PER_DAY) - day_start).alias("to_hour"),
        )
    )


def hour_slots(ranges: DataFrame) -> DataFrame:
    """Explode each resolved range into one row per hour, with a 1-based ``slot_no``."""
    hours = explode_day_slots(ranges).withColumn(
        "hour", explode(sequence("from_hour", col("to_hour") - 1))
    )
    slot_no = clock.epoch_hour() - clock.timestamp_to_epoch_hour("start_ts") + 1
    return hours.select(*ranges.columns, slot_no.alias("slot_no"), *HOUR_KEY)


def requested_hours(ranges: DataFrame) -> DataFrame:
    """Return the distinct ``date`` and ``hour`` pairs covered by any resolved range."""
    range_mask = clock.hour_bit("to_hour") - clock.hour_bit("from_hour")
    daily_masks = (
        explode_day_slots(ranges).groupBy("date").agg(bit_or(range_mask).alias("mask"))
    )
    hours = daily_masks.withColumn("hour", clock.explode_hours_of_day())
    return hours.filter(clock.has_hour("mask")).select(*HOUR_KEY)
