"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return exactly ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. All
columns are nullable, and every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from viewtally.llm.corpus import DOCUMENT_COLUMNS, read_table
from viewtally.llm.jaccard import drop_near_duplicates
from viewtally.llm.packing import pack_documents
from viewtally.llm.quality import score_quality, train_quality_model
from viewtally.llm.queries import EOS_TOKEN_ID, WORD_TOKENIZER
from viewtally.llm.repeats import remove_repeats
from viewtally.llm.scratch import working_tables
from viewtally.llm.secret_scan import redact_secrets
from viewtally.llm.stages import run_stages
from viewtally.llm.tokens import get_tokenizer_path
from viewtally.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train the quality classifier on the ``labels`` table and drop the documents it rejects.

    Null and blank texts are always dropped. If there are no labels, all other documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_quality(docs, model, keep=DOCUMENT_COLUMNS)
    return scored_df.filter("accepted").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` in each connected component.

    Documents match when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are kept once. Texts with no words never match another document.
    """
    return drop_near_duplicates(docs, keep=DOCUMENT_COLUMNS, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words. Documents left empty are kept."""
    return _recompute_char_counts(
        remove_repeats(docs, window=35, keep=DOCUMENT_COLUMNS)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]``. No rows are dropped, and null texts stay null."""
    return _recompute_char_counts(redact_secrets(docs, keep=DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its chunks and their positions in 4,096-token sequences."""
    return pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID, window=4096
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising the output between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = PIPELINE_STAGES
    with working_tables(spark, "pipeline") as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        # Packing writes to its own table, so its result outlives these temporary tables.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run all stages, keep their results, and go on from there when started again."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args()
    run_stages(build_session(), PIPELINE_STAGES, args.corpus, args.out).show(
        truncate=False
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
