"""Traffic by title text. Views are pre-aggregated to avoid parsing a title for every hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    posexplode,
    sort_array,
    when,
)

from viewtally.functions.titles import (
    canonicalize_title,
    extract_namespace,
    extract_title_words,
)
from viewtally.operators.joins import join_lookup
from viewtally.operators.ranking import REPORT_SIZE, top_k
from viewtally.operators.views import sum_views, select_valid_views, sum_views_by
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize


def canonical_title_totals(fact: DataFrame) -> DataFrame:
    """Sum views per title, merging spellings that differ only in URL encoding or Unicode form."""
    return (
        sum_views_by(select_valid_views(fact), *PAGE_KEY)
        .withColumn("title", canonicalize_title())
        .groupBy("domain", "title")
        .agg(count("*").cast("int").alias("spellings"), sum_views())
    )


def namespace_traffic(fact: DataFrame) -> DataFrame:
    """Compute each domain's daily pages, views and share by title prefix, such as ``Forum``."""
    group_cols = ["date", "domain"]
    namespace_totals = materialize(
        sum_views_by(select_valid_views(fact), *group_cols, "page")
        .groupBy(*group_cols, extract_namespace().alias("namespace"))
        .agg(count("*").alias("pages"), sum_views())
    )
    # Every title can have its own prefix, so a domain may have too many namespaces for a window.
    domain_totals = namespace_totals.groupBy(*group_cols).agg(sum_views("domain_views"))
    share = (col("views") / col("domain_views")).alias("share")
    return join_lookup(namespace_totals, domain_totals, group_cols, "inner").select(
        *namespace_totals.columns, share
    )


def top_title_words(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top title words by views per domain and day, to find topics that span pages."""
    group_cols = ["date", "domain"]
    word_totals = (
        sum_views_by(select_valid_views(fact), *group_cols, "page")
        .select(*group_cols, explode(extract_title_words()).alias("word"), "views")
        .groupBy(*group_cols, "word")
        .agg(sum_views(), count("*").alias("pages"))
    )
    ranked = top_k(word_totals, group_cols, [desc("views"), "word"], k)
    return ranked.select(*group_cols, "rank", "word", "views", "pages")


def domain_title_overlap(fact: DataFrame) -> DataFrame:
    """Compute the shared title count and Jaccard index for domain pairs that share a viewed title.

    To avoid a self-join on title, titles are grouped by their set of domains. Each task partially
    aggregates those sets into a domain co-occurrence matrix, whose diagonal is the title count.
    """
    domain_sets = (
        select_valid_views(fact)
        .select(*PAGE_KEY)
        .distinct()
        .groupBy("page")
        .agg(sort_array(collect_list("domain")).alias("domains"))
        .groupBy("domains")
        .count()
    )
    domain_a = col("domain_a")
    domain_b = col("domain_b")
    shared_titles = col("shared_titles")
    domain_title_count = F.max(when(domain_a == domain_b, shared_titles))
    return (
        domain_sets.select("*", posexplode("domains").alias("place", "domain_a"))
        .withColumn(
            "domain_b", explode(expr("slice(domains, place + 1, size(domains))"))
        )
        .groupBy(domain_a, domain_b)
        .agg(F.sum("count").alias("shared_titles"))
        .select(
            domain_a,
            domain_b,
            domain_title_count.over(Window.partitionBy(domain_a)).alias("titles_a"),
            domain_title_count.over(Window.partitionBy(domain_b)).alias("titles_b"),
            shared_titles,
        )
        .filter(domain_a < domain_b)
        .withColumn(
            "jaccard",
            shared_titles / (col("titles_a") + col("titles_b") - shared_titles),
        )
    )
