"""Read and write a corpus as binary files of token ids, sorted by ``doc_id``.

A folder contains ``*.s8b`` files and the Parquet table ``manifest``. The manifest is written last
and is the source of truth for committed files, so orphan files from failed tasks are ignored.
Documents never span files. The file layout is little-endian throughout::

    header           "S8BIDS01", then the document, block, word and escape counts (u64)
    doc_ids          i64 per document
    doc_offsets      i64 per document, plus an end offset: offsets into the token ids
    word_offsets     i64 per block, plus an end offset: offsets into words
    escape_offsets   i64 per block, plus an end offset: offsets into escapes
    words            u64, see ``simple8b``
    escapes          u32
    id_is_null       u8 per document
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from viewtally.llm import simple8b
from viewtally.llm.arrays import to_binary_array, chunks, offsets_of
from viewtally.llm.scratch import working_tables
from viewtally.llm.simple8b import BLOCK_IDS
from viewtally.llm.tasks import map_batches, broadcast_model, slice_batches
from viewtally.llm.tokens import ID_TYPE, TEXT_BYTES_PER_BATCH, DocumentEncoder
from viewtally.storage.location import Location

MANIFEST_SCHEMA = "file_name STRING, start BIGINT, n_tokens BIGINT, n_documents BIGINT"

_MAGIC = b"S8BIDS01"
_HEADER_FORMAT = "<8s4Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SECTION_TYPES = ("<i8", "<i8", "<i8", "<i8", "<u8", "<u4", "?")
_IDS_PER_CHUNK = 512 * BLOCK_IDS


def write_token_files(
    docs: DataFrame,
    folder: str | Location,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = 1 << 22,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to ``folder``.

    The folder must not already contain a manifest. Documents are range-partitioned and sorted by
    ``doc_id``, and each task writes the files for its partition. A task rolls over to a new file
    soon after reaching ``ids_per_file``, which bounds its memory use.

    A null or empty text produces only ``end_id``, and long texts are never truncated. A null
    ``doc_id`` sorts first. Rows with a duplicate ``doc_id`` are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Location.resolve(spark, folder)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    encoder = broadcast_model(spark, DocumentEncoder(tokenizer_path, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        slices = slice_batches(batches, "text", TEXT_BYTES_PER_BATCH)
        encoded = (
            (batch["doc_id"], *encoder.value.encode(batch["text"])) for batch in slices
        )
        for file_index, (doc_ids, token_ids, doc_lengths) in enumerate(
            _iter_file_batches(encoded, ids_per_file)
        ):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid4().hex}.s8b"
            with (folder / file_name).create() as stream:
                write_token_file(stream, doc_ids, token_ids, doc_lengths)
            yield [partition_id], [file_index], [file_name], [len(token_ids)], [
                len(doc_lengths)
            ]

    texts = docs.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
    file_stats_ddl = (
        "task INT, number INT, file_name STRING, n_tokens BIGINT, n_documents BIGINT"
    )
    with working_tables(spark, "token-files") as save:
        file_stats = save(map_batches(sorted_texts, write_partition, file_stats_ddl))
        _build_manifest(file_stats).write.parquet((folder / "manifest").uri)


def read_token_files(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    folder = Location.resolve(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with (folder / entry["file_name"]).open() as stream:
                file = TokenFile(stream.read())
            doc_lengths = np.diff(file.doc_offsets)
            for doc_slice in chunks(doc_lengths, _IDS_PER_CHUNK):
                offsets = file.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = to_binary_array(
                    file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield file.doc_ids[doc_slice], entry["start"] + offsets[
                    :-1
                ], doc_lengths[doc_slice], token_ids

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet((folder / "manifest").pattern)
    num_partitions = min(
        max(manifest.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ddl = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return map_batches(manifest.repartition(num_partitions), read_partition, ddl)


def write_token_file(
    stream: pa.NativeFile,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
) -> None:
    """Write one token file from concatenated token ids and per-document token counts."""
    id_chunks = (
        token_ids[start : start + _IDS_PER_CHUNK]
        for start in range(0, max(len(token_ids), 1), _IDS_PER_CHUNK)
    )
    encoded = simple8b.EncodedBlocks(
        *map(np.concatenate, zip(*map(simple8b.encode, id_chunks)))
    )
    counts = (
        len(doc_lengths),
        len(encoded.word_counts),
        len(encoded.words),
        len(encoded.escapes),
    )
    sections = (
        doc_ids.fill_null(0).to_numpy(),
        *map(offsets_of, (doc_lengths, encoded.word_counts, encoded.escape_counts)),
        encoded.words,
        encoded.escapes,
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    stream.write(struct.pack(_HEADER_FORMAT, _MAGIC, *counts))
    for section, dtype in zip(sections, _SECTION_TYPES, strict=True):
        stream.write(section.astype(dtype, copy=False).tobytes())


class TokenFile:
    """A parsed token file with random access: only the blocks covering a range are decoded."""

    def __init__(self, content: bytes):
        if len(content) < _HEADER_BYTES or not content.startswith(_MAGIC):
            raise ValueError("This is no token file.")
        _, num_docs, num_blocks, num_words, num_escapes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        counts = (
            num_docs,
            num_docs + 1,
            num_blocks + 1,
            num_blocks + 1,
            num_words,
            num_escapes,
            num_docs,
        )
        sizes = [
            np.dtype(dtype).itemsize * count
            for dtype, count in zip(_SECTION_TYPES, counts)
        ]
        *starts, expected_size = accumulate(sizes, initial=_HEADER_BYTES)
        if expected_size != len(content):
            raise ValueError(
                f"The token file has {len(content)} bytes instead of {expected_size}."
            )
        sections = [
            np.frombuffer(content, *spec)
            for spec in zip(_SECTION_TYPES, counts, starts)
        ]
        self.doc_ids = pa.array(sections[0], mask=sections[-1])
        self.doc_offsets = sections[1]
        self._word_offsets, self._escape_offsets, self._words, self._escapes = sections[
            2:-1
        ]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the file's token ids in the range ``[start, stop)``."""
        first_block = start // BLOCK_IDS
        end_block = -(-stop // BLOCK_IDS)
        decoded = simple8b.decode(
            self._words[
                self._word_offsets[first_block] : self._word_offsets[end_block]
            ],
            self._escapes[
                self._escape_offsets[first_block] : self._escape_offsets[end_block]
            ],
            np.diff(self._word_offsets[first_block : end_block + 1]),
        )
        return decoded[
            start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS
        ].astype(ID_TYPE)


def _iter_file_batches(encoded: Iterable[tuple], ids_per_file: int) -> Iterator[tuple]:
    """Buffer encoded batches and yield ``(doc_ids, token_ids, doc_lengths)`` per output file."""
    doc_ids, token_ids, doc_lengths = [], [], []

    def flush() -> tuple:
        file_batch = (
            pa.array(doc_ids, pa.int64()),
            np.concatenate(token_ids),
            np.concatenate(doc_lengths),
        )
        for buffer in (doc_ids, token_ids, doc_lengths):
            buffer.clear()
        return file_batch

    for batch_doc_ids, batch_token_ids, offsets in encoded:
        doc_ids += batch_doc_ids.to_pylist()
        token_ids.append(batch_token_ids)
        doc_lengths.append(np.diff(offsets))
        if sum(map(len, token_ids)) >= ids_per_file:
            yield flush()
    if token_ids:
        yield flush()


def _build_manifest(file_stats: DataFrame) -> DataFrame:
    """Compute each file's global ``start`` offset from running sums across and within tasks."""
    task_totals = sorted(file_stats.groupBy("task").sum("n_tokens").collect())
    task_offsets = pa.table(
        {
            "task": pa.array([task for task, _ in task_totals], pa.int32()),
            "base": offsets_of([count for _, count in task_totals])[:-1],
        }
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("number"))
    start = (col("base") + running_total - col("n_tokens")).alias("start")
    return file_stats.join(
        file_stats.sparkSession.createDataFrame(task_offsets), "task"
    ).select("file_name", start, "n_tokens", "n_documents")
