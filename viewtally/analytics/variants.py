"""Clustering of title variants linked by an edit distance of one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    md5,
    right,
    sequence,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from viewtally.operators.components import connected_components, with_component_stats
from viewtally.operators.joins import join_lookup
from viewtally.operators.views import select_valid_views, sum_views_by
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize


def title_variant_groups(fact: DataFrame, min_length: int = 8) -> DataFrame:
    """Return pages with variants in their domain, plus each group's ``main_page``, size and views.

    Two titles of at least ``min_length`` code points share an edge if they differ by one insertion,
    deletion or substitution. Each group is a connected component of that graph.
    """
    if min_length < 2:
        raise ValueError(
            "Titles shorter than two code points are all variants of each other."
        )
    eligible_views = select_valid_views(fact).filter(F.length("page") >= min_length)
    titles = materialize(
        sum_views_by(eligible_views, *PAGE_KEY).withColumn("node", md5("page"))
    )
    members = titles.join(
        connected_components(_find_one_edit_edges(titles)), ["domain", "node"]
    )
    return with_component_stats(members).withColumnRenamed("lead_page", "main_page")


def _find_one_edit_edges(titles: DataFrame) -> DataFrame:
    """Return edges that yield the same connected components as the full single-edit graph.

    Titles one edit apart match a pattern with a single wildcard (``gap``), which is empty for the
    shorter title, if any. Titles matching a pattern form a clique, so linking each to the minimum
    node is sufficient. A pattern matches at most one title per code point, plus the shorter title.
    """
    prefix = left("page", "gap")
    suffix = right("page", col("width") - 1 - col("gap"))
    patterns = (
        _find_candidate_halves(titles)
        .withColumn("gap", explode(sequence("first_gap", "last_gap")))
        .select(
            "domain", "node", "gap", unhex(md5(concat(prefix, suffix))).alias("rest")
        )
    )
    min_node = F.min("node").over(Window.partitionBy("rest", "gap", "domain"))
    edges = patterns.select("domain", min_node.alias("a"), col("node").alias("b"))
    return edges.filter(col("a") != col("b")).distinct()


def _find_candidate_halves(titles: DataFrame) -> DataFrame:
    """Return the title halves in which a single edit could produce another title.

    A single edit leaves one half of the longer title (of length ``width``) unchanged, so that half
    serves as a blocking key. Most titles share neither half with another title and are pruned
    before a pattern is generated for each position.
    """
    width, length = col("width"), F.length("page")
    midpoint = shiftright(width, 1)
    edit_in_tail = col("edit_in_tail")
    unchanged_half = when(edit_in_tail, left("page", midpoint)).otherwise(
        right("page", width - midpoint)
    )
    halves = (
        titles.withColumn("width", explode(array(length, length + 1)))
        .withColumn("edit_in_tail", explode(lit([False, True])))
        .select(
            *PAGE_KEY,
            "node",
            width,
            xxhash64("domain", width, edit_in_tail, unchanged_half).alias("half"),
            when(edit_in_tail, midpoint).otherwise(0).alias("first_gap"),
            (when(edit_in_tail, width).otherwise(midpoint) - 1).alias("last_gap"),
        )
    )
    is_shared = (count("*") > 1) & bool_or(width == length)
    shared_halves = (
        halves.groupBy("half").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return join_lookup(
        halves, materialize(shared_halves.select("half")), ["half"], "left_semi"
    )
