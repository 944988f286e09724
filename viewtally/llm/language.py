"""Language identification with calibrated confidence scores and a rejection threshold."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from viewtally.llm.corpus import ROW_KEY, select_unique_columns, row_key
from viewtally.llm.scratch import MaterializeFn, working_tables
from viewtally.llm.subwords import Network, Subwords, softmax
from viewtally.llm.tasks import (
    add_computed_columns,
    map_batches,
    broadcast_model,
    slice_batches,
)
from viewtally.operators.joins import join_lookup
from viewtally.operators.ranking import top_k
from viewtally.storage.scratch import materialize

UNDETERMINED = "und"

_MIN_SHARDS, _EXAMPLES_PER_SHARD = 6, 4000
_MIN_STEPS = 500
_LEARNING_RATE = 0.3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with precomputed logits (embedding times output layer) per hash bucket.

    A text's mean logits are scaled by ``sharpness * n / (n + caution)`` for ``n`` subwords, which
    lowers the confidence for short texts. The calibration ``curve`` maps the top softmax
    probability to its expected accuracy, the score. Scores below ``threshold`` are rejected.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    sharpness: float = 1.0
    caution: float = 0.0
    curve: tuple[Sequence[float], Sequence[float]] = ((0, 1), (0, 1))
    threshold: float = 0.5

    def averages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean logits and subword count of each text."""
        subwords = Subwords.of(texts, self.logits.shape[1])
        counts = np.maximum(subwords.counts(), 1)
        return (
            np.stack([subwords.totals(row) / counts for row in self.logits], axis=1),
            counts,
        )

    def probabilities(self, mean_logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(
            mean_logits * (self.sharpness * counts / (counts + self.caution))[:, None]
        )

    def predict(
        self, mean_logits: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language index and calibrated score of each text."""
        probs = self.probabilities(mean_logits, counts)
        return probs.argmax(1), np.interp(probs.max(1), *self.curve)


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    buckets: int = 1 << 16,
    dimensions: int = 16,
    epochs: int = 3,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Up to ``examples_per_language`` full documents per language are sampled by hash. Each epoch runs
    stochastic gradient descent per shard and averages the resulting weights. A fifth of the
    examples is held out to calibrate the scores and find the lowest threshold above which
    predictions reach ``precision``. If there are no examples, the model has no languages.
    """
    with working_tables(docs.sparkSession, "language") as save:
        examples = save(_sample_examples(docs, examples_per_language))
        languages = tuple(
            sorted(row.lang for row in examples.select("lang").distinct().collect())
        )
        if not languages:
            return LanguageModel((), np.zeros((0, buckets)))
        label = array_position(lit(list(languages)), col("lang")) - 1
        examples = examples.withColumn("label", label)
        is_holdout = col("rank") % _CALIBRATION_STRIDE == 0
        network = Network.untrained(buckets, dimensions, len(languages))
        network = _fit_network(examples.filter(~is_holdout), network, epochs, save)
        model = LanguageModel(
            languages, (network.embeddings @ network.output).T.astype(float, "C")
        )
        return _calibrate_model(model, examples.filter(is_holdout), precision)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row's full ``text``, passing through the ``keep`` columns.

    ``lang_pred`` is the most likely language, with ties broken alphabetically. ``score`` is its
    calibrated probability and ``accepted`` is whether that meets the model's threshold. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Duplicate rows are preserved, empty input gives empty output, and output columns
    overwrite ``keep`` columns of the same name.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(batch: pa.RecordBatch) -> tuple:
        model = model_broadcast.value
        has_letter = batch["accepted"].to_numpy(zero_copy_only=False)
        lang_index = np.zeros(len(batch), int)
        score = np.zeros(len(batch))
        if model.languages:
            lang_index, score = model.predict(*model.averages(batch["text"]))
        names = np.array([*model.languages, UNDETERMINED], object)
        score = score * has_letter
        return (
            names[np.where(has_letter, lang_index, -1)],
            score,
            score >= model.threshold,
        )

    # Store the has-letter flag under an output column name to avoid colliding with a kept column.
    input_df = select_unique_columns(docs, *keep, "text").withColumn(
        "accepted", _has_letter()
    )
    return add_computed_columns(
        input_df, predict, "lang_pred STRING, score DOUBLE, accepted BOOLEAN", keep
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_examples(docs: DataFrame, per_language: int) -> DataFrame:
    """Sample the documents with the lowest hashes in each language, numbered by ``rank``.

    Rows are prefiltered with a hash cutoff derived from each language's row count, so a dominant
    language does not skew the ranking.
    """
    eligible = docs.filter(isnotnull("lang") & _has_letter()).select(
        *row_key(), "lang", "text"
    )
    lang_counts = materialize(eligible.groupBy("lang").count())
    sample_key = shiftrightunsigned(xxhash64(*ROW_KEY), 11) / float(2**53)
    candidates = join_lookup(eligible, lang_counts, ["lang"], "inner").filter(
        sample_key * col("count") <= per_language + 4 * per_language**0.5
    )
    return top_k(candidates.distinct(), ["lang"], [sample_key], per_language).select(
        "lang", "text", "rank"
    )


def _fit_network(
    examples: DataFrame, network: Network, epochs: int, save: MaterializeFn
) -> Network:
    num_buckets = len(network.embeddings)

    def build_subword_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            bags = map(Subwords.of(batch["text"], num_buckets).bag, range(len(batch)))
            yield batch["rank"], batch["label"], *zip(
                *((a.tobytes(), b.tobytes()) for a, b in bags)
            )

    schema = "rank INT, label LONG, buckets BINARY, shares BINARY"
    bags = save(map_batches(examples, build_subword_bags, schema))
    num_shards = max(_MIN_SHARDS, bags.count() // _EXAMPLES_PER_SHARD + 1)
    shard = pmod(xxhash64("rank"), lit(num_shards)).cast("int")
    bags = bags.withColumn("shard", shard).repartitionById(num_shards, "shard")
    for epoch in range(epochs):
        network = _train_epoch(bags, network, epoch, epochs)
    return network


def _train_epoch(bags: DataFrame, network: Network, epoch: int, epochs: int) -> Network:
    """Run one epoch of SGD on each shard and average the weights.

    The learning rate decays to zero over all epochs to avoid bias towards the last examples.
    """
    network_broadcast = broadcast_model(bags.sparkSession, network)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("rank", "ascending"), ("label", "ascending")]
        ).to_pydict()
        examples = [
            (np.frombuffer(buckets, np.int32), np.frombuffer(frequencies, np.float32))
            for buckets, frequencies in zip(shard["buckets"], shard["shares"])
        ]
        order = np.random.default_rng(epoch).permutation(max(len(examples), _MIN_STEPS))
        rates = _LEARNING_RATE * (
            1 - np.linspace(epoch, epoch + 1, len(order)) / epochs
        )
        trained = network_broadcast.value.descend(
            examples, shard["label"], order % len(examples), rates
        )
        return pa.table(
            {name: [weights.tobytes()] for name, weights in trained._asdict().items()}
        )

    results = bags.groupBy("shard").applyInArrow(
        train_shard, "embeddings BINARY, output BINARY"
    )
    mean_weights = [
        sum(np.frombuffer(buffer, np.float32) for buffer in buffers).reshape(
            weights.shape
        )
        / len(buffers)
        for weights, buffers in zip(network, zip(*results.collect()))
    ]
    network_broadcast.destroy()
    return Network(*mean_weights)


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, precision: float
) -> LanguageModel:
    model_broadcast = broadcast_model(examples.sparkSession, model)

    def compute_logits(batch: pa.RecordBatch) -> tuple:
        mean_logits, counts = model_broadcast.value.averages(batch["text"])
        return mean_logits.tolist(), counts

    rows = add_computed_columns(
        examples, compute_logits, "averages ARRAY<DOUBLE>, n LONG", ["label"]
    ).collect()
    if not rows:
        return model
    labels, mean_logits, counts = map(np.array, zip(*sorted(rows)))
    # Label smoothing keeps the sharpness finite when no example is misclassified.
    num_classes = len(model.languages)
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes

    def loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(mean_logits, counts) + 1e-300)
        ).sum()

    grid = product(2 ** np.arange(-4, 6, 0.125), [0, *2.0 ** np.arange(2, 11)])
    model = min((replace(model, sharpness=a, caution=b) for a, b in grid), key=loss)

    probs = model.probabilities(mean_logits, counts)
    is_correct = probs.argmax(1) == labels
    max_probs = probs.max(1)
    # Small samples give a noisy curve, so fit the mean of the softmax probability and the outcome.
    blended = (max_probs + is_correct) / 2
    model = replace(
        model,
        curve=_fit_isotonic_regression(
            np.append(max_probs, [0, 1]), np.append(blended, [0, 1])
        ),
    )

    _, scores = model.predict(mean_logits, counts)
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    num_accepted = np.flatnonzero(meets_precision).max(initial=-1) + 1
    min_threshold = (
        np.nextafter(scores[order[num_accepted]], 2) if num_accepted < len(order) else 0
    )
    return replace(model, threshold=max(float(min_threshold), model.threshold))


def _fit_isotonic_regression(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic regression, fitted by pooling adjacent violators (PAVA)."""
    pools = []
    for point in sorted(zip(x, y), key=lambda point: (point[0], -point[1])):
        pool = np.array([*point, 1.0])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, sizes = np.transpose(pools)
    return x_sums / sizes, y_sums / sizes
