import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm.corpus import read_table
from viewtally.llm.language import identify_languages, train_language_model
from viewtally.llm.queries import predicted_languages
from viewtally.llm.subwords import Subwords

# Synthetic languages that differ only in their most frequent syllable, so that predictions cover
# the full confidence range.
SYLLABLES = {
    "aa": "ka ti mo ru zé ka ka ka",
    "bb": "ka ti mo ru zé zé zé zé",
    "cc": "ka ti mo ru zé mo mo mo",
}


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


def generate_labelled_docs(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), k=count)
    sizes = [1, 3, 10, 100]
    return [
        (n, generate_text(rng, lang, rng.choice(sizes)), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (1, "12 34", "zz"), (2, "no language", None)]
    docs = with_conflicting_columns(
        documents(spark, generate_labelled_docs(0, 3000) + invalid_rows * 2)
    )
    return train_language_model(docs)


def test_subword_bag_is_consistent_with_totals():
    subwords = Subwords.of(pa.array(["Ab ab é", None, "b"]), 1000)
    values, (buckets, frequencies) = np.random.default_rng(0).random(
        1000
    ), subwords.bag(0)
    assert subwords.counts().tolist() == [18, 0, 3]
    assert subwords.totals(values)[0] == pytest.approx(
        18 * frequencies @ values[buckets]
    )


def test_scores_are_calibrated_and_low_confidence_texts_rejected(spark, model):
    docs = documents(spark, generate_labelled_docs(1, 3000))
    result = identify_languages(docs, model, keep=["lang", "n_chars"]).toPandas()
    is_correct = result.lang == result.lang_pred
    assert (
        model.languages == ("aa", "bb", "cc") and is_correct[result.n_chars > 400].all()
    )
    assert (
        is_correct[result.accepted].mean()
        > 0.97
        > 0.85
        > is_correct[~result.accepted].mean()
    )
    for bin_mask in (
        result.score < 0.6,
        result.score.between(0.6, 0.9),
        result.score > 0.9,
    ):
        assert bin_mask.sum() > 200
        assert result.score[bin_mask].mean() == pytest.approx(
            is_correct[bin_mask].mean(), abs=0.1
        )


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(2)
    long_text = (
        f"{generate_text(rng, 'aa', 20_000)} {generate_text(rng, 'bb', 300_000)}"
    )
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, "12, 3! ²", long_text])
    docs = with_conflicting_columns(documents(spark, rows))
    result = identify_languages(
        docs, model, keep=["doc_id", "text", "accepted"]
    ).collect()
    assert bag(row[:2] for row in result) == bag(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter
        assert row.text != long_text or row.lang_pred == "bb"


@pytest.mark.parametrize(
    ("rows", "answer"), [([], "und"), ([(1, "only one", "aa")], "aa")]
)
def test_trains_on_zero_or_one_example(spark, rows, answer):
    model = train_language_model(documents(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "any")]), model).first().lang_pred
        == answer
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_folder, tmp_path
):
    docs = read_table(spark, sample_folder, "documents")
    result = predicted_languages(spark, sample_folder).join(docs, "doc_id").toPandas()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.97

    masked_lang = when(
        col("doc_id").isin(result.doc_id[result.held_out].tolist()), "xx"
    )
    masked_df = docs.withColumns(
        {"lang": masked_lang.otherwise(col("lang")), "source": lit("other")}
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored_df = predicted_languages(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(rescored_df.collect()) == pytest.approx(
        dict(zip(result.doc_id, result.score))
    )
