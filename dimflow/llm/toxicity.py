"""Score toxicity by logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

FTRL-Proximal (McMahan et al., 2013) uses per-coordinate learning rates and keeps a weight at exactly zero
until its accumulated gradient exceeds the L1 penalty. Only a few hundred of the millions of hashed features
get a nonzero weight, so the model can be broadcast and scoring needs no shuffle.
"""

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import files
from dimflow.llm import arrays
from dimflow.llm.corpus import text_or_empty
from dimflow.llm.words import split_words
from dimflow.operators.joins import union_all
from dimflow.scratch import materialize, scratch_scope

THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and optimiser hyperparameters.

    The sample holds at most `max_toxic` toxic and `max_clean` clean documents, selected by a hash of their
    IDs. `max_features` caps the total number of feature occurrences to bound memory use during training.
    """

    max_toxic: int = 3000
    max_clean: int = 7000
    max_features: int = 40_000_000
    hash_bits: int = 22
    max_skip: int = 2
    pair_value: float = 0.1
    prior_documents: float = 12.0
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: nonzero `weights` and their hashed feature indices (`slots`), at most 2**hash_bits of them."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    hash_bits: int
    max_skip: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file on any Hadoop file system."""
        files.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = json.loads(files.read_text(spark, path))
        return cls(
            np.array(saved.pop("slots"), np.int64),
            np.array(saved.pop("weights")),
            **saved,
        )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of `docs` (doc_id, text) joined with `labels` (doc_id, toxic).

    Features come from the text only. Null IDs and null labels are ignored, an ID with conflicting labels is
    treated as toxic, and rows are deduplicated. The intercept is corrected for each class's sampling rate.
    With no training examples, every score is 0.5. Training is deterministic for the same input rows.
    """
    with scratch_scope():
        doc_labels = labels.filter(F.col("toxic").isNotNull()).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(
                F.max(F.col("toxic").cast("boolean")).alias("toxic")
            )
        )
        class_counts = Counter(dict(doc_labels.groupBy("toxic").count().collect()))
        sample = union_all(
            doc_labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_docs)
            for label, max_docs in [(True, config.max_toxic), (False, config.max_clean)]
        )
        examples = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sample), "doc_id")
            .distinct()
        )
        examples = examples.select(
            F.xxhash64("text", "doc_id").alias("turn"), "toxic", _slot_lists(config)
        )

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, sample_labels = _collect_examples(batches, config.max_features)
            weights, intercept = fit_examples(features, sample_labels, config)
            intercept += _log_odds(class_counts) - _log_odds(Counter(sample_labels))
            slots = np.flatnonzero(weights)
            yield pa.record_batch(
                {
                    "slots": [slots],
                    "weights": [weights[slots]],
                    "intercept": [intercept],
                }
            )

        schema = "slots array<bigint>, weights array<float>, intercept double"
        model_rows = (
            examples.repartition(1)
            .sortWithinPartitions("turn")
            .mapInArrow(fit_partition, schema)
            .collect()
        )
    slots, weights, intercept = model_rows[0] if model_rows else ([], [], 0.0)
    return ToxicityModel(
        np.array(slots, np.int64),
        np.array(weights),
        intercept,
        config.hash_bits,
        config.max_skip,
    )


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for the full `text`, and `predicted`: 1 if `score >= threshold`, else 0.

    Null or empty text is scored on the intercept alone. Rows are scored independently, so duplicates get the same
    score and empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    scored = docs.withColumn("score", _predict_probability(docs.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows with a toxicity score below `threshold`, leaving their columns unchanged."""
    return docs.filter(_predict_probability(docs.sparkSession, model) < threshold)


class Ftrl:
    """FTRL-Proximal optimiser state: the adjusted gradient sum and sum of squared gradients per coordinate."""

    def __init__(
        self, size: int, alpha: float, beta: float, l1: float = 0.0, l2: float = 0.0
    ):
        self.sums, self.squares = np.zeros((2, size), np.float32)
        self.alpha = alpha
        self.beta = beta
        self.l1 = l1
        self.l2 = l2

    def weights(self, slots: np.ndarray | slice | int) -> np.ndarray:
        sums = self.sums[slots]
        inverse_rate = (self.beta + np.sqrt(self.squares[slots])) / self.alpha + self.l2
        return (np.clip(sums, -self.l1, self.l1) - sums) / inverse_rate

    def update(
        self, slots: np.ndarray | int, weights: np.ndarray, gradients: np.ndarray
    ) -> None:
        old_squares = self.squares[slots]
        self.squares[slots] = new_squares = old_squares + gradients * gradients
        self.sums[slots] += (
            gradients
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.alpha * weights
        )


def fit_examples(
    features: Sequence[np.ndarray], labels: Sequence[bool], config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit on each example's distinct hash slots and return one binary-feature weight per slot, plus the intercept."""
    values = _feature_values(features, labels, config)
    active_slots = np.flatnonzero(values)
    slot_to_index = np.cumsum(values > 0, dtype=np.int32) - 1
    active_values = values[active_slots]
    features = [slot_to_index[slots[values[slots] > 0]] for slots in features]

    model = Ftrl(len(active_slots), config.alpha, config.beta, config.l1, config.l2)
    bias = Ftrl(1, 2 * config.alpha, config.beta)
    for _ in range(config.epochs):
        for slots, label in zip(features, labels):
            slots = slots.astype(np.intp)
            weights = model.weights(slots)
            intercept = bias.weights(0)
            inputs = active_values[slots]
            error = _sigmoid((weights * inputs).sum() + intercept) - label
            model.update(slots, weights, error * inputs)
            bias.update(0, intercept, error)
    values[active_slots] *= model.weights(slice(None))
    return values, float(bias.weights(0))


def hashed_features(
    texts: pa.Array, hash_bits: int, max_skip: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (document indices, hash slots) for unigrams, bigrams, then skip-grams that skip 1 to `max_skip` words.

    The lower half of the hash space is reserved for unigrams to avoid collisions with the far more numerous pairs.
    """

    def to_slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * arrays.ODD_MULTIPLIER >> np.uint64(65 - hash_bits)).view(
            np.int64
        )

    words = split_words(texts)
    hashes, doc_indices = words.hashes(), words.owners
    yield doc_indices, to_slots(hashes)
    for gap in range(1, max_skip + 2):
        pair_hashes = (
            hashes[:-gap] * arrays.ODD_MULTIPLIER + hashes[gap:] + np.uint64(gap > 1)
        )
        same_doc = doc_indices[:-gap] == doc_indices[gap:]
        yield doc_indices[gap:][same_doc], to_slots(pair_hashes[same_doc]) + (
            1 << hash_bits - 1
        )


def _feature_values(
    features: Sequence[np.ndarray], labels: Sequence[bool], config: TrainingConfig
) -> np.ndarray:
    """Return each feature's input value when present: the absolute value of its smoothed log-count ratio.

    This scaling (Wang and Manning, 2012) keeps the thousands of neutral features in a long text from dominating
    the few discriminative ones. Features too rare to overcome the L1 penalty in one epoch are set to zero.
    """
    counts = np.zeros((2, 1 << config.hash_bits), np.float32)
    for slots, label in zip(features, labels):
        counts[int(label), slots] += 1
    doc_freq = counts.sum(axis=0)
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    counts /= class_totals / class_totals.sum()
    counts += config.prior_documents
    values = np.abs(np.log(counts[1] / counts[0]))
    values[len(values) // 2 :] *= config.pair_value
    return values * (values * doc_freq >= config.l1)


def _deduplicate_features(
    features: Iterator[tuple[np.ndarray, np.ndarray]], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(
        np.concatenate(
            [doc_indices << hash_bits | slots for doc_indices, slots in features]
        )
    )
    keys = keys[arrays.run_start_mask(keys)]
    return keys >> hash_bits, keys & (1 << hash_bits) - 1


def _slot_lists(config: TrainingConfig) -> Column:
    @F.arrow_udf("array<int>")
    def extract_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.text_slices(batch):
                features = hashed_features(
                    texts := batch[row_slice], config.hash_bits, config.max_skip
                )
                doc_indices, slots = _deduplicate_features(features, config.hash_bits)
                yield arrays.list_array(
                    slots.astype(np.int32),
                    np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
                )

    return extract_slots("text").alias("slots")


def _collect_examples(
    batches: Iterator[pa.RecordBatch], feature_budget: int
) -> tuple[list[np.ndarray], list[bool]]:
    features, labels = [], []
    for batch in batches:
        for slots, label in zip(batch["slots"], batch["toxic"].to_pylist()):
            if len(slots) <= feature_budget:
                feature_budget -= len(slots)
                features.append(slots.values.to_numpy().copy())
                labels.append(label)
    return features, labels


def _predict_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.slots, model.weights))
    intercept = model.intercept
    hash_bits = model.hash_bits
    max_skip = model.max_skip

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_slots, weights = broadcast_model.value
        has_weight = np.zeros(1 << hash_bits, bool)
        has_weight[model_slots] = True
        for batch in batches:
            for row_slice in arrays.text_slices(batch):
                features = hashed_features(
                    texts := batch[row_slice], hash_bits, max_skip
                )
                matches = (
                    (doc_indices[mask := has_weight.take(slots)], slots[mask])
                    for doc_indices, slots in features
                )
                doc_indices, slots = _deduplicate_features(matches, hash_bits)
                margins = np.bincount(
                    doc_indices,
                    weights[np.searchsorted(model_slots, slots)],
                    len(texts),
                )
                yield pa.array(_sigmoid(margins + intercept))

    return predict_toxicity(text_or_empty())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -80)))


def _log_odds(class_counts: Counter) -> float:
    return math.log((class_counts[True] + 1) / (class_counts[False] + 1))
