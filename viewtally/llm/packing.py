"""Packing tokenised documents into training sequences with little padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from viewtally.llm.arrays import to_binary_array, concat_ranges
from viewtally.llm.packing_plan import PackingPlan, plan_windows
from viewtally.llm.scratch import saved
from viewtally.llm.tasks import map_batches, broadcast_model, slice_batches
from viewtally.llm.tokens import TEXT_BYTES_PER_BATCH, DocumentEncoder

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_token_id: int,
    window: int = 4096,
    depth: int = 4,
    bins: int = 64,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id``, and pack the tokens into sequences.

    Only documents longer than ``window`` are split, into full windows and a remainder. Returns one
    row per piece: ``doc_id``, its ``start`` and ``length`` in the document, ``ids_crc32``, the
    document's ``doc_tokens``, ``sequence_id`` (contiguous from 0), its ``offset`` in the sequence,
    and the token ``ids``.

    The packing plan is built from the length histogram, which has at most ``window`` rows; see
    ``plan_windows`` for ``depth`` and ``bins``. Pieces of equal length are interchangeable, so each
    is assigned a slot by its rank within that length, and the pieces are shuffled only once.

    A null or empty text yields a piece containing only the EOS token. Every row is packed, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored. Empty input gives empty output.
    """
    if min(window, depth, bins) < 1:
        raise ValueError("window, depth and bins must be positive.")
    pieces = saved(
        _split_into_pieces(docs, DocumentEncoder(tokenizer, eos_token_id), window)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _build_slots(
        docs.sparkSession, plan_windows(histogram, window, depth, bins)
    )

    length = col("length")
    rank = col("rank")
    copies = col("copies")
    in_slot = (rank >= col("first_rank")) & (rank < col("end_rank"))
    # Safe to broadcast: each plan step exhausts a length or a combination, so the window size
    # bounds the number of slots.
    assigned = _rank_within_length(pieces).join(
        broadcast(slots), (length == col("slot_length")) & in_slot
    )
    return assigned.select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        (col("first_offset") + (rank - col("first_rank")) % copies * length).alias(
            "offset"
        ),
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has the unpadded ``ids``, plus the pieces' ``doc_ids`` and ``offsets`` for building an
    attention mask. Group size is bounded by the window size.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, window: int
) -> DataFrame:
    encoder_broadcast = broadcast_model(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder_broadcast.value.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = concat_ranges(0, piece_counts) * window
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            token_bytes = to_binary_array(ids, bounds)
            yield batch["doc_id"].take(doc_indices), starts, np.diff(
                bounds
            ), doc_lengths[doc_indices], token_bytes

    pieces = map_batches(
        docs.select("doc_id", "text"), encode_and_split, _PIECES_SCHEMA
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, using salting to avoid skew on common lengths."""
    piece_keys = ["doc_id", "start", "ids_crc32"]
    partition_keys = ["length", "salt"]
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", pmod(xxhash64(*piece_keys), lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = (
        salted.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, (running_count - col("count")).alias("base"))
    )
    local_rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*piece_keys, "doc_tokens")
    )
    return salted.join(rank_offsets.hint("shuffle_hash"), partition_keys).withColumn(
        "rank", col("base") + local_rank - 1
    )


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of the rank range and start position for each pack and piece length."""
    rows, next_rank, sequence_id = [], {}, 0
    for pack, repeats in plan:
        offset = 0
        for length, copies in pack.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * repeats
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
