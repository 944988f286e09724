"""Aggregate hourly load statuses into per-request outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, isnotnull, when

from viewtally.functions.clock import hour_bit
from viewtally.functions.names import dump_name
from viewtally.plans.requests import explode_day_slots

_STATUSES_BY_COUNTER = {
    "loaded_hours": ("already_loaded", "loaded"),
    "missing_hours": ("missing",),
    "unreachable_hours": ("failed",),
    "rejected_hours": ("rejected", "damaged"),
}
FAILURE_STATUSES = (
    _STATUSES_BY_COUNTER["unreachable_hours"] + _STATUSES_BY_COUNTER["rejected_hours"]
)


def request_outcomes(ranges: DataFrame, hours: DataFrame) -> DataFrame:
    """Count each request's hours by ``load_status`` and derive its ``outcome``.

    The outcome is ``invalid``, ``failed`` (a dump was unreachable, rejected or corrupt;
    ``first_failed_file`` is the earliest), ``incomplete`` (a dump is missing from the source) or
    ``succeeded``. Hours are aggregated into bitmasks per date, so a request joins to one row per
    day of its range.
    """
    daily_masks = hours.groupBy("date").agg(
        *(
            bit_or(
                when(col("load_status").isin(*statuses), hour_bit()).otherwise(0)
            ).alias(name)
            for name, statuses in _STATUSES_BY_COUNTER.items()
        )
    )
    range_mask = hour_bit("to_hour") - hour_bit("from_hour")
    failed_mask = (
        col("unreachable_hours").bitwiseOR(col("rejected_hours")).bitwiseAND(range_mask)
    )
    first_failed_hour = bit_count(failed_mask.bitwiseAND(-failed_mask) - 1)
    outcome = (
        when(isnotnull("error"), "invalid")
        .when(isnotnull("first_failed_file"), "failed")
        .when(col("missing_hours") > 0, "incomplete")
        .otherwise("succeeded")
    )
    return (
        explode_day_slots(ranges, keep_empty=True)
        .join(daily_masks, "date", "left")
        .groupBy("request_id", "error")
        .agg(
            *(
                F.sum(bit_count(range_mask.bitwiseAND(col(name)))).alias(name)
                for name in _STATUSES_BY_COUNTER
            ),
            F.min(when(failed_mask != 0, dump_name(hour=first_failed_hour))).alias(
                "first_failed_file"
            ),
        )
        .fillna(0, list(_STATUSES_BY_COUNTER))
        .select(
            "request_id",
            outcome.alias("outcome"),
            *_STATUSES_BY_COUNTER,
            "first_failed_file",
        )
    )
