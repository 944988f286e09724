"""Build the two variants of the hourly report.

All stored rows are included, even duplicate and invalid ones: null domains and pages are grouped
like any other value, null counts are skipped and a sum of only nulls is null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    col,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    row_number,
    struct,
)

from viewtally.operators.joins import broadcast_calendar_table
from viewtally.operators.ranking import REPORT_SIZE, top_k
from viewtally.schemas import HOUR_KEY, PAGE_KEY

REPORT_COLUMNS = ["page", "domain", "total_page_count"]


def page_totals(fact: DataFrame) -> DataFrame:
    """Sum the views per page, domain and hour as ``total_page_count``."""
    total = F.sum("page_view_count").alias("total_page_count")
    return fact.groupBy(*HOUR_KEY, *PAGE_KEY).agg(total)


def top_pages_per_domain(totals: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the ``k`` most viewed pages per domain and hour, with their ``rank``."""
    ranked = top_k(totals, [*HOUR_KEY, "domain"], report_order()[1:], k)
    return ranked.select(*HOUR_KEY, "domain", "rank", "page", "total_page_count")


def limit_by_domain_desc(totals: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Build the short report: ``k`` rows per hour, from the domains that sort last.

    View counts do not affect which rows are kept. Within a domain, the first titles in order are.
    """
    order_by = [desc_nulls_first("domain"), asc_nulls_last("page")]
    return top_k(totals, HOUR_KEY, order_by, k).drop("rank")


def filter_last_domains(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Pre-filter each hour to the last-sorting domains that the short report may need.

    View counts do not affect its row selection, so other domains need not be summed. A bitmap of
    title hashes gives a lower bound on a domain's distinct titles and is aggregated map-side.
    """
    title_bit = expr("shiftleft(1L, pmod(hash(page), 64))")
    window = Window.partitionBy(*HOUR_KEY).orderBy(desc_nulls_first("domain"))
    candidates = (
        fact.groupBy(*HOUR_KEY, "domain")
        .agg(bit_count(bit_or(title_bit)).alias("titles"))
        .withColumn("ahead", F.sum("titles").over(window) - col("titles"))
        .filter(col("ahead") < k)
        .select(struct(*HOUR_KEY, "domain").alias("needed"))
    )
    join_condition = [
        col(name).eqNullSafe(col("needed")[name]) for name in (*HOUR_KEY, "domain")
    ]
    return fact.join(
        broadcast_calendar_table(candidates) if k <= REPORT_SIZE else candidates,
        join_condition,
        "left_semi",
    )


def report_order() -> list[Column]:
    """Return the report's sort order: domain, then views descending, then page."""
    return [
        asc_nulls_last("domain"),
        desc_nulls_last("total_page_count"),
        asc_nulls_last("page"),
    ]


def with_line_numbers(report: DataFrame) -> DataFrame:
    """Number the rows of each hour's report from 1, as ``line_no``."""
    line_no = row_number().over(Window.partitionBy(*HOUR_KEY).orderBy(*report_order()))
    return report.select(*HOUR_KEY, line_no.alias("line_no"), *REPORT_COLUMNS)
