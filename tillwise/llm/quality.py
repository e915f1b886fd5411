"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Uses the FTRL-Proximal update (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Shards of the training set are processed in parallel, and their updates are averaged after each epoch.

Features are the unigrams and bigrams of words and of word shapes. A shape encodes a word's case,
digits and trailing symbol, and whether it repeats the previous word, so that patterns learned from
low-quality text generalise to unseen words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    hash_ngrams,
    mix_hashes,
    starts_run,
    from_binary_array,
)
from tillwise.llm.batches import Batches, apply_text_udf, map_batches, sanitize_text
from tillwise.llm.words import Words, hash_strings
from tillwise.sources.scratch import eager_shuffle_cleanup, materialize

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
EXAMPLES_PER_SHARD = 2_500
THRESHOLD = 0.3

_INTERCEPT_INDEX = 0
_LOWER, _UPPER, _DIGIT, _SYMBOL, _BEYOND_ASCII = (1 << bit for bit in range(5))
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[128:] = _BEYOND_ASCII


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL hyperparameters. The state is ``z`` (adjusted sum of gradients) and ``n`` (sum of squared gradients)."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update the state in place from one example. ``features`` must not contain duplicates."""
        old_n = n[features]
        weights = self.weights(z[features], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] += (
            gradient - weights * (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed feature, so its size is independent of the training data."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, features, values = _extract_sparse_features(texts)
        return pa.array(
            _sigmoid(np.bincount(rows, self.weights[features] * values, len(texts)))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model from ``labels``, which assigns a ``label`` of 0 or 1 to a subset of ``doc_id``s.

    At most ``max_examples`` labelled ids are sampled by hash. Rows with a null id or any other
    label are ignored, and multiple labels for the same id are averaged. With no training examples,
    the model scores every text 0.5.
    """
    sampled_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    n_shards = math.ceil(sampled_labels.count() / EXAMPLES_PER_SHARD)
    state = np.zeros((2, N_FEATURES), np.float32)
    if n_shards:
        with eager_shuffle_cleanup(docs.sparkSession):
            examples = _build_training_examples(docs, sampled_labels, n_shards)
            for _ in range(epochs):
                state += _compute_epoch_updates(examples, state, optimizer) / n_shards
    return QualityModel(optimizer.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least ``threshold``).

    The score depends only on the full text. Null or blank text is scored using just the
    intercept. Rows are scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.scores(texts),
        "double",
        sanitize_text(),
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, with their columns unchanged."""
    scored = score_quality(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter(F.col("predicted") == 1).select("row.*")


def _build_training_examples(
    docs: DataFrame, sampled_labels: DataFrame, n_shards: int
) -> DataFrame:
    """Build labelled sparse vectors, one shard per partition, in a deterministic pseudo-random order."""
    vector = apply_text_udf(
        docs.sparkSession,
        _build_sparse_vectors,
        "features binary, values binary",
        sanitize_text(),
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    examples = labelled_docs.select(
        "label", vector.alias("vector"), F.xxhash64("text", "doc_id").alias("turn")
    )
    return materialize(
        examples.repartition(n_shards, "turn")
        .sortWithinPartitions("turn")
        .select("label", "vector.*")
    )


def _compute_epoch_updates(
    examples: DataFrame, state: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train each shard for one epoch and return the sum of the shards' state deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Batches) -> Batches:
        z, n = local_state = broadcast_state.value.astype(np.float64)
        for batch in batches:
            features, offsets = from_binary_array(batch["features"], np.int32)
            values, _ = from_binary_array(batch["values"], np.float32)
            for start, end, label in zip(
                offsets, offsets[1:], batch["label"].to_pylist()
            ):
                optimizer.learn(z, n, features[start:end], values[start:end], label)
        z, n = delta = (local_state - broadcast_state.value).astype(np.float32)
        updated_features = np.flatnonzero(delta.any(axis=0))
        yield pa.record_batch(
            {
                "feature": updated_features,
                "z": z[updated_features],
                "n": n[updated_features],
            }
        )

    shard_deltas = map_batches(
        examples, train_shard, "feature bigint, z float, n float"
    )
    feature_deltas = (
        shard_deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, feature_deltas["feature"].to_numpy()] = (
        feature_deltas["z"],
        feature_deltas["n"],
    )
    return total_delta


def _extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, feature and value of each n-gram occurrence in COO format. Duplicate entries are additive."""
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.entries]
    has_previous_word = ~starts_run(words.rows)
    is_repeated_word = has_previous_word & ~starts_run(word_hashes)
    shape_hashes = mix_hashes(
        2 * _encode_word_shapes(words.vocabulary)[words.entries] + is_repeated_word
    )

    rows, hashes = [], []
    for unigram_hashes in (word_hashes, shape_hashes):
        rows += [words.rows, words.rows[has_previous_word]]
        hashes += [
            unigram_hashes,
            hash_ngrams(unigram_hashes, 2)[has_previous_word[1:]],
        ]
    rows = np.concatenate(rows)
    features = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    values = (np.maximum(words.counts, 1) ** -0.5)[rows]
    return (
        np.concatenate([rows, np.arange(len(texts))]),
        np.concatenate([features, np.full(len(texts), _INTERCEPT_INDEX, np.int32)]),
        np.concatenate([values, np.ones(len(texts))]),
    )


def _build_sparse_vectors(texts: pa.Array) -> pa.Array:
    rows, features, values = _extract_sparse_features(texts)
    unique_keys, inverse_indices = np.unique(
        rows << FEATURE_BITS | features, return_inverse=True
    )
    offsets = np.searchsorted(unique_keys >> FEATURE_BITS, np.arange(len(texts) + 1))
    features = to_binary_array((unique_keys % N_FEATURES).astype(np.int32), offsets)
    values = to_binary_array(
        np.bincount(inverse_indices, values).astype(np.float32), offsets
    )
    return pa.StructArray.from_arrays([features, values], ["features", "values"])


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's character classes and trailing symbol, if any, as an integer."""
    data, offsets = get_string_buffers(vocabulary)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    char_classes = np.bitwise_or.reduceat(
        _BYTE_CLASSES[data], offsets[non_empty_indices]
    )
    last_bytes = data[offsets[non_empty_indices + 1] - 1]
    shapes = np.zeros(len(vocabulary), np.uint64)
    shapes[non_empty_indices] = 256 * char_classes.astype(np.uint64) + last_bytes * (
        _BYTE_CLASSES[last_bytes] == _SYMBOL
    )
    return shapes


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
