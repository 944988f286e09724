import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    with_edge_case_ids,
    words_of,
)
from viewtally.llm.corpus import read_table
from viewtally.llm.quality import Logistic, score_quality, train_quality_model
from viewtally.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    probabilities = 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    coefficients, intercept = Logistic.fit(
        features, probabilities, np.ones(20_000), 1e-6
    )
    assert [*coefficients, intercept] == pytest.approx([2, -1, 0.5], abs=1e-3)


def test_classifies_held_out_documents_correctly(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = train_quality_model(docs, labels.where(~is_held_out))
    result = (
        score_quality(docs, model).join(labels.where(is_held_out), "doc_id").toPandas()
    )
    acceptance_rates = result.groupby("quality").accepted.mean()
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.3
    assert result.score.mean() == pytest.approx(result.quality.mean(), abs=0.05)
    assert quality_scores(spark, sample_folder).count() == docs.count()


def test_co_training_learns_unlabelled_spam_from_pseudo_labels(spark):
    rng = random.Random(1)

    def generate_page(kind: str) -> tuple:
        # Both spam types are synthetic and share the same fictitious source.
        text = " ".join(generate_words(rng, 60)).translate(
            str.maketrans("0123456789", "aeioubcdfg")
        )
        variants = {
            "good": text,
            "shouting": text.upper(),
            "symbols": f"{text} ".replace(" ", "## "),
        }
        return variants[kind].strip(), "en", "library" if kind == "good" else "farm"

    kinds = ["good", "shouting"] * 100 + ["good", "symbols"] * 200
    docs = documents(spark, [(n, *generate_page(kind)) for n, kind in enumerate(kinds)])
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, int(kinds[n] == "good")) for n in range(200)]
    )
    test_df = documents(spark, [(n, generate_page("symbols")[0]) for n in range(50)])

    def get_mean_content_score(model) -> float:
        return score_quality(test_df, model).agg(avg("content_score")).first()[0]

    baseline, co_trained = (
        train_quality_model(docs, labels, exchanges=n) for n in (0, 3)
    )
    assert all(co_trained.pseudo_labels.values()) and not any(
        baseline.pseudo_labels.values()
    )
    assert (
        get_mean_content_score(co_trained)
        < 0.2
        < 0.5
        < get_mean_content_score(baseline)
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 1)],
        [(3, 0), (3, 1), (4, 1), (5, 1), (6, None), (7, 0), (None, 0), (1, 1)],
    ],
)
def test_edge_case_rows_and_sparse_labels_produce_valid_scores(spark, labels):
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(0), 300_000))]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    result = score_quality(docs, model, keep=["doc_id", "text", "score"]).collect()
    assert bag(row[:2] for row in result) == bag(rows)
    for row in result:
        assert 0 <= row.score <= bool(words_of(row.text))
        assert len(labels) > 1 or row.accepted == bool(words_of(row.text))


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert score_quality(
        docs, train_quality_model(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    ).isEmpty()
