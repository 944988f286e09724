"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses the text and the other uses only page metadata. In each round, both score the
whole unlabelled corpus, and each one's most confident predictions become pseudo-labels for the
other. Finally, both are calibrated on held-out labels and combined into an ensemble.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from viewtally.llm.arrays import to_binary_array, get_bytes_and_offsets
from viewtally.llm.corpus import ROW_KEY, select_unique_columns, row_key
from viewtally.llm.quality_views import extract_content_features, extract_page_features
from viewtally.llm.scratch import working_tables
from viewtally.llm.tasks import add_computed_columns, map_batches
from viewtally.llm.words import Words
from viewtally.operators.ranking import top_k

FEATURE_VIEWS = ("content", "page")

_INPUT_COLUMNS = ("text", "lang", "source", "n_chars")
_CALIBRATION_STRIDE = 4
_PSEUDO_LABEL_WEIGHT = 0.25
_PENALTIES = {"content": 0.02, "page": 0.5, "calibration": 0.01}


class Logistic(NamedTuple):
    """A logistic regression model."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        penalty: float,
    ) -> "Logistic":
        """Minimise weighted log loss plus an L2 penalty using Newton's method with step halving."""
        design = np.column_stack([features, np.ones(len(features))])

        def loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + penalty * coefs @ coefs / 2
            )

        coefs = np.zeros(design.shape[1])
        while True:
            probs = _sigmoid(design @ coefs)
            gradient = (weights * (probs - targets)) @ design + penalty * coefs
            hessian = (design.T * (weights * probs * (1 - probs))) @ design
            step = np.linalg.solve(hessian + penalty * np.eye(len(coefs)), gradient)
            if step @ gradient < 1e-6:
                return cls(coefs[:-1], float(coefs[-1]))
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs = coefs - step

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slopes + self.intercept

    def log_loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        logits = self.log_odds(features)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Apply Platt scaling using held-out rows. Return ``self`` if either class is missing."""
        positives = labels.sum()
        negatives = (1 - labels).sum()
        if not (positives and negatives):
            return self
        targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
            negatives + 2
        )
        logits = self.log_odds(features)[:, None]
        (scale,), shift = Logistic.fit(
            logits, targets, np.ones(len(labels)), _PENALTIES["calibration"]
        )
        return Logistic(scale * self.slopes, scale * self.intercept + shift)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their ensemble, and the pseudo-label count from each view."""

    views: dict[str, Logistic]
    combination: Logistic
    pseudo_labels: dict[str, int]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 16_000,
    exchanges: int = 3,
    per_exchange: int = 250,
    confidence: float = 0.95,
) -> QualityModel | None:
    """Co-train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and all unlabelled documents.

    Up to ``max_labelled`` labelled documents are sampled by hash, and a quarter of them are held
    out for calibration. In each of up to ``exchanges`` rounds, each view pseudo-labels its top
    ``per_exchange`` documents per class with a probability of at least ``confidence``.

    Null labels are ignored, and labels for duplicate ids are averaged. Texts without words are
    excluded from training. Returns ``None`` if no labelled documents remain.
    """
    with working_tables(docs.sparkSession, "quality") as save:
        features = add_computed_columns(
            docs.select("doc_id", *row_key(), *_INPUT_COLUMNS).withColumn(
                "key", xxhash64(*ROW_KEY)
            ),
            _extract_features,
            "has_words BOOLEAN, content BINARY, page BINARY",
            ["doc_id", "key"],
        )
        targets = labels.groupBy("doc_id").agg(
            avg(expr("int(quality > 0)")).alias("target")
        )
        corpus = save(features.filter("has_words").join(targets, "doc_id", "left"))
        labelled = _sample_labelled_rows(
            corpus.filter(isnotnull("target")), max_labelled
        )
        if not labelled.num_rows:
            return None

        is_holdout = np.arange(1, labelled.num_rows + 1) % _CALIBRATION_STRIDE == 0
        train_rows = labelled.filter(~is_holdout)
        pseudo_labels = {view: train_rows.slice(0, 0) for view in FEATURE_VIEWS}
        classifiers = {
            view: _fit_view(view, train_rows, pseudo_labels) for view in FEATURE_VIEWS
        }
        for _ in range(exchanges):
            used_keys = np.concatenate(
                [table["key"].to_numpy() for table in pseudo_labels.values()]
            )
            unlabelled = corpus.filter(isnull("target"))
            selected = _select_pseudo_labels(
                unlabelled, classifiers, used_keys, per_exchange, confidence
            )
            if not selected.num_rows:
                break
            for view in FEATURE_VIEWS:
                new_rows = selected.filter(pc.field("teacher") == view).select(
                    train_rows.column_names
                )
                pseudo_labels[view] = pa.concat_tables(
                    [pseudo_labels[view], new_rows.cast(train_rows.schema)]
                )
            classifiers = {
                view: _fit_view(view, train_rows, pseudo_labels)
                for view in FEATURE_VIEWS
            }
    counts = {view: pseudo_labels[view].num_rows for view in FEATURE_VIEWS}
    return QualityModel(
        *_calibrate_ensemble(classifiers, labelled.filter(is_holdout)), counts
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    keep: Sequence[str] = ("doc_id",),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``keep`` columns with ``score``, the probability that each row is high quality.

    ``content_score`` and ``page_score`` are the per-view scores, and ``accepted`` is whether
    ``score`` meets ``threshold``. Texts are not truncated, and null metadata is a regular value.
    Null or blank texts score 0. If ``model`` is ``None``, all other texts score 1. Duplicate rows
    are preserved, empty input gives empty output, and output columns overwrite ``keep`` columns of
    the same name.
    """

    def score_batch(batch: pa.RecordBatch) -> tuple:
        has_words, *features = _extract_features(batch)
        scores = np.ones((len(FEATURE_VIEWS) + 1, len(batch)))
        if model:
            logits = [
                model.views[view].log_odds(_decode_feature_matrix(f))
                for view, f in zip(FEATURE_VIEWS, features)
            ]
            scores = _sigmoid(
                np.stack([model.combination.log_odds(np.transpose(logits)), *logits])
            )
        score, *view_scores = scores * has_words
        return score, score >= threshold, *view_scores

    schema = "score DOUBLE, accepted BOOLEAN, content_score DOUBLE, page_score DOUBLE"
    return add_computed_columns(
        select_unique_columns(docs, *keep, *_INPUT_COLUMNS), score_batch, schema, keep
    )


def _extract_features(part: pa.RecordBatch) -> tuple:
    """Return a has-words flag and both feature views, serialised as float16, for each text."""
    words = Words.of(part["text"])
    views = (
        extract_content_features(words).astype(np.float16),
        extract_page_features(part, words).astype(np.float16),
    )
    encoded = (
        to_binary_array(v.ravel(), np.arange(len(v) + 1) * v.shape[1]) for v in views
    )
    return words.counts > 0, *encoded


def _decode_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return get_bytes_and_offsets(column)[0].view(np.float16).reshape(len(column), -1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_labelled_rows(labelled: DataFrame, limit: int) -> pa.Table:
    """Sample the rows with the lowest keys, sorted by class so the holdout split is stratified."""
    # Keys are hashes, so a cutoff can be derived from the row count without a global sort.
    fraction = min(Fraction(limit + 4 * math.isqrt(limit), max(labelled.count(), 1)), 1)
    candidates = labelled.filter(col("key") <= int(fraction * (2**64 - 1)) - 2**63)
    sample = (
        candidates.select("key", "target", *FEATURE_VIEWS)
        .distinct()
        .toArrow()
        .sort_by("key")[:limit]
    )
    return sample.sort_by([("target", "ascending"), ("key", "ascending")])


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> Logistic:
    """Fit one view's classifier on the labelled rows and the other view's pseudo-labels."""
    rows = pa.concat_tables(
        [
            labelled,
            *(table for teacher, table in pseudo_labels.items() if teacher != view),
        ]
    )
    weights = np.where(
        np.arange(rows.num_rows) < labelled.num_rows, 1.0, _PSEUDO_LABEL_WEIGHT
    )
    return Logistic.fit(
        _decode_feature_matrix(rows[view]),
        rows["target"].to_numpy(),
        weights,
        _PENALTIES[view],
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    teachers: dict[str, Logistic],
    used_keys: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    """Select the ``k`` most confident predictions for each ``teacher`` and class.

    Top-k is applied per batch, then per salt, then globally, so no task receives an entire class.
    """

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            is_unused = ~np.isin(keys, used_keys)
            for view, teacher in teachers.items():
                logits = teacher.log_odds(_decode_feature_matrix(batch[view])).round(6)
                for target, margin in ((1.0, logits), (0.0, -logits)):
                    confident = np.flatnonzero(
                        is_unused & (_sigmoid(margin) >= confidence)
                    )
                    top_indices = confident[
                        np.lexsort((keys[confident], -margin[confident]))[:k]
                    ]
                    constants = [view] * len(top_indices), [target] * len(top_indices)
                    yield *constants, margin[top_indices], *batch.take(
                        top_indices
                    ).columns

    schema = "teacher STRING, target DOUBLE, margin DOUBLE, key LONG, content BINARY, page BINARY"
    candidates = map_batches(
        unlabelled.select("key", *FEATURE_VIEWS), select_candidates, schema
    )
    num_salts = math.isqrt(
        int(unlabelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    candidates = candidates.withColumn("lane", pmod("key", lit(num_salts)))
    for group_keys in (["teacher", "target", "lane"], ["teacher", "target"]):
        candidates = top_k(candidates, group_keys, [desc("margin"), "key"], k)
    return candidates.toArrow().sort_by("key")


def _calibrate_ensemble(
    views: dict[str, Logistic], holdout: pa.Table
) -> tuple[dict[str, Logistic], Logistic]:
    """Calibrate each view, then the weighted mean of their logits that best fits ``holdout``."""
    labels = holdout["target"].to_numpy()
    if not 0 < labels.sum() < len(labels):
        return views, Logistic(np.array([0.5, 0.5]), 0.0)
    views = {
        view: views[view].calibrated(_decode_feature_matrix(holdout[view]), labels)
        for view in FEATURE_VIEWS
    }
    logits = np.transpose(
        [
            views[view].log_odds(_decode_feature_matrix(holdout[view]))
            for view in FEATURE_VIEWS
        ]
    )
    ensembles = (
        Logistic(np.array([weight, 1 - weight]), 0.0)
        for weight in np.linspace(0.1, 0.9, 9)
    )
    candidates = (ensemble.calibrated(logits, labels) for ensemble in ensembles)
    return views, min(
        candidates, key=lambda candidate: candidate.log_loss(logits, labels)
    )
