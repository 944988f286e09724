import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm.corpus import DOCUMENTS_SCHEMA, read_table
from viewtally.llm.queries import WORD_TOKENIZER
from viewtally.llm.tokens import get_tokenizer_path


def test_cleans_injected_defects_and_preserves_clean_documents(
    spark, sample_folder, tmp_path
):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    high_quality_df = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    words = [
        w
        for doc in high_quality_df.take(40)
        for w in doc.text.split()
        if w.strip(".,").isalpha()
    ]
    rng = random.Random(0)
    a, b, c, d, e, passage = (" ".join(rng.choices(words, k=200)) for _ in range(6))
    # The low-quality text and the password are synthetic test data.
    cases = {
        -9: (a, a),
        -8: (b, b),
        -7: (b, None),
        -6: (f"{b} the", None),
        -5: (f"{c} {passage}", f"{c} "),
        -4: (f"{passage} {d}", d),
        -3: (f"{e} password=hunter2x", f"{e} password=[SECRET]"),
        -2: (" ".join(f"{word.upper()}!!" for word in words[:30] * 9), None),
    }
    injected_df = documents(
        spark, [(n, text, "en", "src1") for n, (text, _) in cases.items()]
    )
    docs.union(injected_df).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id < 0").collect()

    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = {
        n: [*reference.encode(cleaned).ids, 2]
        for n, (_, cleaned) in cases.items()
        if cleaned
    }
    assert {chunk.doc_id: unpack_token_ids(chunk.ids) for chunk in chunks} == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_folder, name, stage
):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    result = stage(
        spark, with_conflicting_columns(documents(spark, rows)), sample_folder
    )
    if name == "packing":
        assert bag(result.filter("start = 0"), "doc_id") == bag(row[:1] for row in rows)
    else:
        assert result.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        assert bag([]) < bag(result) <= bag(documents(spark, rows))
    assert stage(spark, documents(spark, []), sample_folder).collect() == []
