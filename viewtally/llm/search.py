"""Exact top-k inner product search over a vector-approximation file (VA-file)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from viewtally.llm.approximations import (
    Approximation,
    to_padded_matrix,
    refine_top_k,
    resize_matrix,
)
from viewtally.llm.crowds import Parts
from viewtally.llm.scratch import MaterializeFn, saved, working_tables
from viewtally.llm.tasks import map_batches
from viewtally.operators.ranking import top_k

BLOCK_COMPONENTS = 1 << 18

# Added to each vector's component count, so that blocks of short vectors also stay small.
_ROW_OVERHEAD_COMPONENTS = 16
_BOUNDS_PER_BATCH = 1 << 20


def quantize_vectors(df: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component quantized to ``floor(scale * x)``.

    Drops vectors that are null or have a null, infinite or NaN component.
    """
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform(column, lambda x: floor(x.cast("double") * scale))
    return df.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows with the highest inner product.

    Takes ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact ``score``. Ties go to the smaller id.

    Rows are hash-partitioned into blocks of about ``block_components`` components. Query blocks
    first scan only the approximations, giving each query a lower bound on its kth score and the
    candidate blocks that can reach it. Exact vectors are fetched only for those blocks, and are
    scored in order of their bounds until the kth result is certain. No task emits more than ``k``
    rows per query and block, however many vectors are similar.

    Rows with a null id or vector are dropped. Shorter vectors are zero-padded. Rows that share an
    id are treated as distinct: each is a separate query and a candidate for the others. Other
    columns are ignored, and empty input gives empty output. Raises an error if vectors are large
    enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    with working_tables(vectors.sparkSession, "search") as materialize:
        df = vectors.select(
            col("vec_id").cast("long"), "vector", is_query.alias("is_query")
        )
        df = df.dropna(subset=["vec_id", "vector"])
        df = materialize(df.withColumn("row", monotonically_increasing_id()))
        row_size = coalesce(F.max(F.size("vector")), lit(0)) + _ROW_OVERHEAD_COMPONENTS
        num_rows, num_queries, row_size = df.agg(
            F.count("*"), count_if("is_query"), row_size
        ).first()
        block_size = max(block_components // row_size, 1)

        index = materialize(
            _build_approximation_index(
                _group_into_blocks(df, num_rows // block_size + 1)
            )
        )
        queries = df.filter("is_query")
        query_blocks = _group_into_blocks(queries, num_queries // block_size + 1)
        bounds = materialize(
            _scan_score_bounds(
                index,
                query_blocks,
                num_rows // block_size + 1,
                num_queries // block_size + 1,
                k,
            )
        )
        scored = _score_candidate_blocks(
            _batch_queries_by_block(
                index,
                materialize(_select_candidate_blocks(bounds, queries, k)),
                block_size,
                materialize,
            ),
            k,
        )
        neighbours = top_k(scored, ["row"], [desc("score"), "vec_id"], k)
        return saved(neighbours.select("query_id", "rank", "vec_id", "score"))


def _group_into_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    members = collect_list(struct("row", "vec_id", "vector")).alias("members")
    return df.groupBy(pmod(xxhash64("row"), lit(num_blocks)).alias("block")).agg(
        members
    )


def _build_approximation_index(blocks: DataFrame) -> DataFrame:
    """Build the VA-file, with each block's approximation and exact vectors in separate columns."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row in _iter_rows(batches):
            members = row["members"].values
            vectors = to_padded_matrix(members.field("vector"))
            id_arrays = (members.field(name).to_numpy() for name in ("row", "vec_id"))
            arrays = *Approximation.of(vectors), *id_arrays, vectors
            yield [[row["block"].as_py()], *([array.tobytes()] for array in arrays)]

    schema = "block LONG, cells BINARY, marks BINARY, rows BINARY, vec_ids BINARY, vectors BINARY"
    return map_batches(blocks, encode_blocks, schema)


def _scan_score_bounds(
    file: DataFrame,
    query_blocks: DataFrame,
    num_blocks: int,
    num_query_blocks: int,
    k: int,
) -> DataFrame:
    """Compute score bounds for each query ``row`` and ``block``.

    ``highest`` is the largest upper bound, and ``assured`` holds the ``k`` largest lower bounds.
    """

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _iter_rows(batches):
            for queries, lower_bounds, upper_bounds in _iter_score_bounds(row):
                top_lower_bounds = np.partition(
                    lower_bounds, max(lower_bounds.shape[1] - k, 0), axis=1
                )[:, -k:]
                block_ids = pa.repeat(row["block"], len(queries))
                yield queries.field("row"), block_ids, upper_bounds.max(
                    1
                ), top_lower_bounds.tolist()

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    query_blocks = query_blocks.withColumnRenamed("block", "sheet").withColumn(
        "block", explode_range(num_blocks)
    )
    approximations = file.drop("vec_ids", "vectors").withColumn(
        "sheet", explode_range(num_query_blocks)
    )
    block_pairs = approximations.join(query_blocks.hint("merge"), ["block", "sheet"])
    return map_batches(
        block_pairs,
        compute_bounds,
        "row LONG, block LONG, highest DOUBLE, assured ARRAY<DOUBLE>",
    )


def _select_candidate_blocks(
    bounds: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return one row per query and candidate block, with the query's score threshold as ``floor``."""
    lower_bounds = bounds.select("row", explode("assured").alias("floor"))
    thresholds = top_k(lower_bounds, ["row"], [desc("floor")], k).filter(
        col("rank") == k
    )
    queries_with_threshold = queries.join(thresholds, "row", "left").fillna(
        float("-inf"), "floor"
    )
    return (
        bounds.drop("assured")
        .join(queries_with_threshold, "row")
        .filter("highest >= floor")
    )


def _batch_queries_by_block(
    file: DataFrame, candidates: DataFrame, size: int, materialize: MaterializeFn
) -> DataFrame:
    """Split each block's queries into batches of about ``size``, replicating the block to each."""
    partitioner = Parts(candidates, "block", "party", lit(1), size, materialize)
    return (
        partitioner.dealt(candidates, "row")
        .groupBy(*partitioner.key)
        .agg(collect_list(struct("row", "vec_id", "vector", "floor")).alias("members"))
        .join(partitioner.copied(file).hint("merge"), partitioner.key)
    )


def _score_candidate_blocks(query_batches: DataFrame, k: int) -> DataFrame:
    """Return each query's top matches in each candidate block, with their exact scores."""

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _iter_rows(batches):
            ids = np.frombuffer(row["vec_ids"].as_py(), np.int64)
            vectors = np.frombuffer(row["vectors"].as_py(), np.int64).reshape(
                len(ids), -1
            )
            for queries, _, upper_bounds in _iter_score_bounds(row):
                query_vectors = resize_matrix(
                    to_padded_matrix(queries.field("vector")), vectors.shape[1]
                )
                query_args = zip(
                    query_vectors, upper_bounds, queries.field("floor").to_pylist()
                )
                indices, scores, _ = zip(
                    *(
                        refine_top_k(query, vectors, ids, upper, threshold, k)
                        for query, upper, threshold in query_args
                    )
                )
                hit_queries = queries.take(
                    np.repeat(np.arange(len(indices)), list(map(len, indices)))
                )
                hits = ids[np.concatenate(indices)], np.concatenate(scores)
                yield hit_queries.field("row"), hit_queries.field("vec_id"), *hits

    schema = "row LONG, query_id LONG, vec_id LONG, score LONG"
    return map_batches(query_batches, score_blocks, schema)


def _iter_score_bounds(
    row: dict[str, pa.Scalar],
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield query batches with their lower and upper bounds on a block. Self-matches get ``-inf``."""
    approximation = Approximation.from_bytes(row["cells"].as_py(), row["marks"].as_py())
    row_ids = np.frombuffer(row["rows"].as_py(), np.int64)
    members = row["members"].values
    batch_size = max(_BOUNDS_PER_BATCH // len(row_ids), 1)
    for queries in (
        members.slice(start, batch_size) for start in range(0, len(members), batch_size)
    ):
        lower_bounds, upper_bounds = approximation.bounds(
            to_padded_matrix(queries.field("vector"))
        )
        is_self_match = queries.field("row").to_numpy()[:, None] == row_ids
        lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
        yield queries, lower_bounds, upper_bounds


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        yield from (
            dict(zip(batch.column_names, values)) for values in zip(*batch.columns)
        )
