"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

Pairwise document overlaps are the incidence matrix times its transpose. ``Incidence`` deduplicates
shingle sets and prunes rows that cannot match. The remaining rows are partitioned into blocks of
bounded size, with near-duplicates colocated. A pair of blocks is multiplied, in a single task, only
if it passes the prefix and size filters. Candidate document pairs are never shuffled.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from viewtally.llm.arrays import get_values_and_offsets
from viewtally.llm.corpus import ROW_KEY, row_key
from viewtally.llm.crowds import Parts
from viewtally.llm.incidence import Incidence
from viewtally.llm.overlaps import find_similar_pairs
from viewtally.llm.scratch import MaterializeFn, saved, working_tables
from viewtally.llm.tasks import map_batches
from viewtally.operators.components import find_component_roots, connected_components

BLOCK_ENTRIES = 1 << 18
# Added to each row's n-gram count so that blocks of short rows also stay small.
_ROW_OVERHEAD_ENTRIES = 256
_SET_COLUMNS = ("set_id", "size", "shingles")


def jaccard_components(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Two documents share an edge if their sets of ASCII case-folded ``n``-word shingles have a
    Jaccard similarity of at least ``threshold``. Returns each row's ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the component) and ``component_size`` (its row count).
    Shingles are compared by 64-bit hashes.

    Diagonal blocks are multiplied first, each with its leader. Rows connected to the same leader
    need no further comparison with each other, so a large near-duplicate cluster takes linear time.

    A text with fewer than ``n`` words is one shingle. Null or blank text has no shingles and forms
    a singleton component. Every row is returned, including those with null or duplicate ids;
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored,
    and empty input produces empty output.
    """
    with working_tables(docs.sparkSession, "jaccard") as save:
        members = _assign_groups(
            docs, n, _validate_params(n, threshold), block_entries, save
        )
        group_stats = members.dropna(subset="group").groupBy("group")
        group_stats = save(
            group_stats.agg(F.min("doc_id").alias("lowest"), count("*").alias("rows"))
        )
        return saved(
            members.join(group_stats, "group", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("lowest", "doc_id").alias("component_id"),
                coalesce("rows", lit(1)).alias("component_size"),
            )
        )


def jaccard_edges(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and each document's set membership.

    A set is identified by the smallest id of its documents. Edges have ``left_id``, ``right_id``,
    ``overlap`` and ``similarity``. The membership has ``doc_id`` and ``representative_id``, which
    is null for text without words. Edge cases are handled as in ``jaccard_components``. Prefer that
    function when components are enough, as a near-duplicate cluster has quadratically many edges.
    """
    min_similarity = _validate_params(n, threshold)

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for left, right, left_idx, right_idx, overlap in _compare_block_pairs(
            batches, min_similarity
        ):
            unique_pairs = (
                left_idx < right_idx
                if left.field("set_id").equals(right.field("set_id"))
                else slice(None)
            )
            left_idx = left_idx[unique_pairs]
            right_idx = right_idx[unique_pairs]
            overlap = overlap[unique_pairs]
            union_size = (
                left.field("size").to_numpy()[left_idx]
                + right.field("size").to_numpy()[right_idx]
                - overlap
            )
            endpoints = left.field("first_id").take(left_idx), right.field(
                "first_id"
            ).take(right_idx)
            yield *endpoints, overlap, overlap / union_size

    with working_tables(docs.sparkSession, "jaccard") as save:
        matrix = Incidence.of(docs, n, min_similarity, save)
        rows = matrix.rows.join(matrix.sets, "set_id").withColumn(
            "family", col("leader")
        )
        pairs = _block_pairs(rows, ["first_id"], block_entries, save)
        edges = map_batches(
            pairs, compute_edges, "a LONG, b LONG, overlap LONG, similarity DOUBLE"
        )
        endpoints = sort_array(array("a", "b"))
        id_columns = endpoints[0].alias("left_id"), endpoints[1].alias("right_id")
        edges = edges.select(*id_columns, "overlap", "similarity")
        members = matrix.documents.join(matrix.sets, "digest", "left")
        members = members.select("doc_id", col("first_id").alias("representative_id"))
        return saved(edges), saved(members)


def drop_near_duplicates(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id", "text"),
    n: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the ``keep`` columns of exactly one row per ``jaccard_components`` component.

    The row with the smallest id is retained, with ties broken by the lowest row key. Texts without
    words match nothing and are all retained, apart from rows with the same id and text.
    """
    with working_tables(docs.sparkSession, "jaccard") as save:
        members = _assign_groups(
            docs, n, _validate_params(n, threshold), BLOCK_ENTRIES, save
        )
        min_key = F.min(struct(isnull("doc_id"), *ROW_KEY))
        singleton_key = when(isnull("group"), struct(*ROW_KEY))
        retained_keys = members.groupBy("group", singleton_key).agg(
            *(min_key[key].alias(key) for key in ROW_KEY)
        )
        retained_keys = saved(retained_keys.select(*ROW_KEY))
    keyed_docs = docs.select(*row_key(), struct(*keep).alias("row"))
    return (
        keyed_docs.join(retained_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _validate_params(n: int, threshold: float) -> Fraction:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive and the threshold above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _assign_groups(
    docs: DataFrame, n: int, min_similarity: Fraction, entries: int, save: MaterializeFn
) -> DataFrame:
    """Label each document with its component as ``group``, which is null for text without words."""
    matrix = Incidence.of(docs, n, min_similarity, save)
    nodes = save(_cluster_diagonal_blocks(matrix.rows, min_similarity, entries, save))
    connected_to_leader = col("node") == col("leader")
    rows = matrix.rows.join(nodes, "set_id").withColumn(
        "family", when(connected_to_leader, -1 - col("leader")).otherwise(col("leader"))
    )

    def compute_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for left, right, left_idx, right_idx, _ in _compare_block_pairs(
            batches, min_similarity
        ):
            node_ids = np.concatenate([left.field("node"), right.field("node")])
            root_ids = node_ids[
                find_component_roots(left_idx, len(left) + right_idx, len(node_ids))
            ]
            yield np.unique(
                np.stack([node_ids, root_ids])[:, node_ids != root_ids], axis=1
            )

    edges = map_batches(
        _block_pairs(rows, ["node"], entries, save),
        compute_spanning_edges,
        "a LONG, b LONG",
    )
    # A leader's id labels its followers' node, but the leader itself may belong to another node.
    leaders = nodes.join(nodes.select(col("node").alias("set_id")).distinct(), "set_id")
    edges = edges.union(leaders.filter("set_id != node"))
    labels = connected_components(
        edges.selectExpr("'' domain", "string(a) a", "string(b) b")
    )
    labels = save(labels.selectExpr("bigint(node) node", "bigint(component) component"))

    sets = matrix.sets.join(nodes.join(labels, "node", "left"), "set_id", "left")
    sets = sets.select("digest", coalesce("component", "node", "set_id").alias("group"))
    return save(matrix.documents.join(sets, "digest", "left"))


def _cluster_diagonal_blocks(
    rows: DataFrame, min_similarity: Fraction, entries: int, save: MaterializeFn
) -> DataFrame:
    """Assign each set a ``node``: its leader if connected within its block, else its local root."""

    def cluster_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, _, left_idx, right_idx, _ in _compare_block_pairs(
            batches, min_similarity, "left"
        ):
            set_ids = block.field("set_id").to_numpy()
            yield set_ids[1:], set_ids[
                find_component_roots(left_idx, right_idx, len(block))
            ][1:]

    followers = rows.withColumn("family", col("leader"))
    partitioner = _build_block_partitioner(followers, entries, save)
    leaders = rows.select(
        col("set_id").alias("family"), struct(*_SET_COLUMNS).alias("leader")
    )
    blocks = _aggregate_blocks(
        partitioner.dealt(followers.select("family", *_SET_COLUMNS), "set_id"), []
    )
    blocks = blocks.join(partitioner.copied(leaders).hint("merge"), partitioner.key)
    blocks = blocks.select(concat(array("leader"), "rows").alias("left"))
    return map_batches(blocks, cluster_blocks, "set_id BIGINT, node BIGINT")


def _build_block_partitioner(
    rows: DataFrame, entries: int, save: MaterializeFn
) -> Parts:
    """Build a partitioner that splits each ``family`` into blocks of target size ``entries``."""
    return Parts(
        rows, "family", "block", col("size") + _ROW_OVERHEAD_ENTRIES, entries, save
    )


def _aggregate_blocks(partitioned_rows: DataFrame, more: Sequence[str]) -> DataFrame:
    rows = collect_list(struct(*_SET_COLUMNS, *more)).alias("rows")
    return partitioned_rows.groupBy("family", "block").agg(rows)


def _block_pairs(
    rows: DataFrame, more: Sequence[str], entries: int, save: MaterializeFn
) -> DataFrame:
    """Return the distinct block pairs (``left``, ``right``) whose product may contain an edge.

    A negative ``family`` marks rows already known to be connected, so it is not paired with itself.
    Pairs are enumerated by block id before the block data is joined in, which distributes a large
    family's products across many tasks.
    """
    prefix_bounds = save(
        rows.select("family", "size", inline("prefix"))
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("least"), F.max("reach").alias("reach"))
    )
    family_pairs = save(
        prefix_bounds.alias("a")
        .join(prefix_bounds.alias("b"), "shingle")
        .filter("a.family < b.family OR a.family = b.family AND a.family >= 0")
        .filter("a.least <= b.reach AND b.least <= a.reach")
        .select("a.family", col("b.family").alias("other"))
        .distinct()
    )
    paired_families = family_pairs.select(
        explode(array("family", "other")).alias("family")
    ).distinct()
    partitioner = _build_block_partitioner(rows, entries, save)
    left_key = partitioner.key
    right_key = ["other", "other_block"]
    partitioned_rows = partitioner.dealt(
        rows.select("family", *_SET_COLUMNS, *more), "set_id"
    )
    blocks = save(
        _aggregate_blocks(
            partitioned_rows.join(
                partitioner.copied(paired_families), left_key, "left_semi"
            ),
            more,
        )
    )
    return (
        family_pairs.join(blocks.select(*left_key), "family")
        .join(blocks.select(*left_key).toDF(*right_key), "other")
        .filter("family < other OR block <= other_block")
        .join(blocks.toDF(*left_key, "left").hint("merge"), left_key)
        .join(blocks.toDF(*right_key, "right").hint("merge"), right_key)
        .select("left", "right")
    )


def _compare_block_pairs(
    batches: Iterator[pa.RecordBatch],
    min_similarity: Fraction,
    right_col: str = "right",
) -> Iterator[tuple]:
    """Yield each pair of blocks with the row indices and overlaps of the edges between them."""
    for batch in batches:
        for left, right in zip(batch["left"], batch[right_col]):
            blocks = left.values, right.values
            yield *blocks, *find_similar_pairs(
                *(get_values_and_offsets(b.field("shingles")) for b in blocks),
                min_similarity,
            )
