"""Filter and aggregate fact rows by hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from viewtally.operators.joins import broadcast_calendar_table
from viewtally.schemas import HOUR_KEY


def select_hours(
    fact: DataFrame, ledger: DataFrame, slots: DataFrame | None = None
) -> DataFrame:
    """Return the fact rows whose hour is in ``ledger`` and, if given, also in ``slots``.

    Duplicate hour entries do not duplicate rows, and the fact table is never shuffled.
    """
    hours = ledger if slots is None else ledger.join(slots, HOUR_KEY, "left_semi")
    return fact.join(
        broadcast_calendar_table(hours.select(*HOUR_KEY)), HOUR_KEY, "left_semi"
    )


def scan_hours(fact: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the fact rows for a small subset of the loaded hours.

    The hours are collected eagerly and inlined as literals to enable partition pruning.
    """
    keys = {date * 100 + hour for date, hour in hours.select(*HOUR_KEY).collect()}
    if not keys:
        return fact.limit(0)
    dates = ", ".join(map(str, {key // 100 for key in keys}))
    return fact.filter(
        f"date IN ({dates}) AND date * 100L + hour IN ({', '.join(map(str, keys))})"
    )


def compute_hour_totals(fact: DataFrame, rows_col: str, views_col: str) -> DataFrame:
    """Return each hour's row count and total views under the given column names."""
    return fact.groupBy(*HOUR_KEY).agg(
        count("*").alias(rows_col),
        zeroifnull(F.sum("page_view_count")).alias(views_col),
    )


def with_hour_totals(
    hours: DataFrame, fact: DataFrame, rows_col: str, views_col: str
) -> DataFrame:
    """Join :func:`compute_hour_totals` to ``hours``, with zeros for hours that have no rows."""
    totals = broadcast_calendar_table(compute_hour_totals(fact, rows_col, views_col))
    joined = hours.join(totals, HOUR_KEY, "left").fillna(0, [rows_col, views_col])
    return joined.select(*hours.columns, rows_col, views_col)
