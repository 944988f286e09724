"""Queries that run the corpus operators on a folder's tables and hash any large output values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from viewtally.llm.bpe import encode_texts
from viewtally.llm.corpus import read_table
from viewtally.llm.jaccard import jaccard_components
from viewtally.llm.language import identify_languages, train_language_model
from viewtally.llm.packing import pack_documents
from viewtally.llm.quality import score_quality, train_quality_model
from viewtally.llm.repeats import remove_repeats
from viewtally.llm.search import quantize_vectors, top_k_neighbours
from viewtally.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from viewtally.llm.token_files import read_token_files, write_token_files
from viewtally.llm.tokens import get_tokenizer_path
from viewtally.storage.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID).drop(
        "ids"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, training on all but the quarter marked ``held_out``."""
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_holdout)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    deduplicated = remove_repeats(read_table(spark, folder, "documents"), window=35)
    remaining_text = trim(regexp_replace("text", r"\s{2,}+|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    vectors = quantize_vectors(read_table(spark, folder, "embeddings"), scale=1024)
    return top_k_neighbours(vectors, col("vec_id") % 100 == 0, k=10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return encode_texts(docs, get_tokenizer_path(WORD_TOKENIZER), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with classifiers co-trained on the labels and the corpus."""
    docs = read_table(spark, folder, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, folder, "labels"))
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents at 85% Jaccard similarity on 4-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), n=4, threshold=0.85
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the known-pattern matches."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return array_join(parts, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _sha256(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each document's location."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
