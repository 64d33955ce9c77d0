"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are the unigrams and bigrams of three representations of a text: its words, their
shapes, and whether each repeats the previous word. The last two let the model detect all-caps text,
excessive symbols and word repetition even in out-of-vocabulary words.
"""

import math
import string
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm import arrays
from tripfold.llm.buckets import repartition_by_bucket
from tripfold.llm.corpus import deduplicate_by_doc_id, select_texts, sanitize_text
from tripfold.llm.tasks import Batches, filter_by_text, map_batches, slice_batches
from tripfold.storage.scratch import broadcast_if_small

_FEATURE_BITS = 20
_BIAS_INDEX = 1 << _FEATURE_BITS
_SLICE_BYTES = 1 << 18
# Smoothing term added to the word count, so one unusual word does not dominate a short text.
_DAMPING_WORDS = 10

_WEIGHTS_SCHEMA = pa.schema({"feature": pa.int64(), "weight": pa.float64()})
_SCORES_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id.
    Each task makes ``epochs`` passes over about ``task_examples`` of them, and the tasks' weights
    are averaged. ``alpha`` and ``beta`` set the per-feature learning rate; ``l1`` and ``l2`` are
    the regularisation strengths.
    """

    max_examples: int = 20_000
    task_examples: int = 3_500
    epochs: int = 4
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (probability of label 1) for every row, regardless of id.

        The score depends only on the text. Null, empty and blank texts get the bias-only score.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, _SLICE_BYTES):
                scores = _score_texts(batch["text"], weights.value)
                yield pa.record_batch(
                    [batch["doc_id"], pa.array(scores)], schema=_SCORES_SCHEMA
                )

        return map_batches(select_texts(docs), score_batches, _SCORES_SCHEMA)

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns.

        Texts are scored as they are read and are not shuffled, however many are filtered out. Null
        and duplicate ids are resolved by :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def meets_min_score(texts: pa.Array) -> np.ndarray:
            return _score_texts(texts, weights.value) >= min_score

        return filter_by_text(
            deduplicate_by_doc_id(docs), sanitize_text(), meets_min_score, _SLICE_BYTES
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the model to the documents labelled 0 or 1 in ``labels`` (``doc_id`` and ``label``).

    Other label values, null ids and labels without a matching document are ignored. Multiple labels
    for a document are averaged, and each row with a duplicate id is a separate example. With no
    examples, every score is 0.5. The result is independent of row order and partitioning.
    """
    targets = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("double").alias("target")
        )
        .filter(F.col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    id_hash = F.xxhash64("doc_id")
    sample = broadcast_if_small(targets.orderBy(id_hash).limit(training.max_examples))
    n_tasks = max(1, math.ceil(sample.count() / training.task_examples))
    examples = select_texts(docs).join(sample, "doc_id")
    examples = examples.withColumn(
        "bucket", F.pmod(id_hash, F.lit(n_tasks)).cast("int")
    )
    sorted_examples = repartition_by_bucket(examples, n_tasks).sortWithinPartitions(
        "bucket", "doc_id", "text"
    )
    task_weights = map_batches(
        sorted_examples, partial(_train_partition, training=training), _WEIGHTS_SCHEMA
    )
    # Sum as decimals so the result does not depend on aggregation order.
    weight_sum = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    mean_weights = (
        task_weights.groupBy("feature")
        .agg((weight_sum / n_tasks).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_BIAS_INDEX + 1, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix: row, feature and square root of the smoothed term frequency."""
    data, offsets = arrays.to_flat_bytes(texts)
    starts, ends, word_offsets = arrays.find_word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    row = arrays.counts_to_segment_ids(n_words)
    word_hashes = arrays.hash_spans(data, starts, ends)
    shapes = (
        _BYTE_SHAPES[data[starts]]
        | _BYTE_SHAPES[data[np.maximum(ends - 2, starts)]] << 8
        | _BYTE_SHAPES[data[ends - 1]] << 16
        | np.minimum((ends - starts) // 3, 4) << 24
    )
    repetition_tokens = arrays.is_run_start(row, word_hashes) + np.uint64(1 << 32)
    has_next = row[1:] == row[:-1]
    row_bits = row << _FEATURE_BITS
    keys = []
    for unigrams in (
        word_hashes,
        arrays.mix64(shapes.view(np.uint64)),
        arrays.mix64(repetition_tokens),
    ):
        bigrams = (
            unigrams[:-1] * arrays.GOLDEN_RATIO_64 + unigrams[1:]
        ) * arrays.GOLDEN_RATIO_64
        keys.append(row_bits | _feature_index(unigrams))
        keys.append((row_bits[1:] | _feature_index(bigrams))[has_next])
    keys = np.sort(np.concatenate(keys))
    run_offsets = arrays.find_run_offsets(keys)
    row = keys[run_offsets[:-1]] >> _FEATURE_BITS
    feature = keys[run_offsets[:-1]] & (_BIAS_INDEX - 1)
    return row, feature, np.sqrt(np.diff(run_offsets) / (n_words[row] + _DAMPING_WORDS))


class FtrlOptimizer:
    """Follow-the-regularised-leader for logistic loss, with per-feature learning rates."""

    def __init__(self, size: int, training: TrainingConfig):
        self._training = training
        self._pull = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise regularised cumulative loss; L1 zeroes small ones."""
        config, z = self._training, self._pull[features]
        denominator = (
            config.beta + np.sqrt(self._squares[features])
        ) / config.alpha + config.l2
        return (z.clip(-config.l1, config.l1) - z) / denominator

    def update(self, features: np.ndarray, values: np.ndarray, target: float) -> None:
        """Apply the update for one example. Its feature indices must be unique."""
        weights = self.weights(features)
        old_sum_sq = self._squares[features]
        gradient = (_sigmoid((weights * values).sum()) - target) * values
        new_sum_sq = old_sum_sq + gradient**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._training.alpha
        self._pull[features] += gradient - sigma * weights
        self._squares[features] = new_sum_sq


def _train_partition(batches: Batches, training: TrainingConfig) -> Batches:
    def iter_examples():
        for batch in slice_batches(batches, _SLICE_BYTES):
            row, feature, value = extract_hashed_features(batch["text"])
            spans = pairwise(np.searchsorted(row, np.arange(batch.num_rows + 1)))
            buckets = batch["bucket"].to_pylist()
            targets = batch["target"].to_pylist()
            for bucket, target, (start, stop) in zip(buckets, targets, spans):
                features = np.append(feature[start:stop], _BIAS_INDEX).astype(np.int32)
                yield bucket, features, np.append(value[start:stop], 1).astype(
                    np.float32
                ), target

    for _, group in groupby(iter_examples(), lambda example: example[0]):
        examples = list(group)
        optimizer = FtrlOptimizer(_BIAS_INDEX + 1, training)
        rng = np.random.default_rng(0)
        for _ in range(training.epochs):
            for idx in rng.permutation(len(examples)):
                optimizer.update(*examples[idx][1:])
        weights = optimizer.weights()
        nonzero_idx = np.flatnonzero(weights)
        yield pa.record_batch(
            [nonzero_idx, weights[nonzero_idx]], schema=_WEIGHTS_SCHEMA
        )


def _score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    row, feature, value = extract_hashed_features(texts)
    return _sigmoid(
        np.bincount(row, weights[feature] * value, len(texts)) + weights[_BIAS_INDEX]
    )


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(np.float64(0.5) * margin)


def _build_byte_shapes() -> np.ndarray:
    """Map bytes to shapes: lowercase, uppercase, digit or non-ASCII. Others map to themselves."""
    shapes = np.minimum(np.arange(256), 128)
    for char_class in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        shapes[list(char_class.encode())] = ord(char_class[0])
    return shapes


_BYTE_SHAPES = _build_byte_shapes()
