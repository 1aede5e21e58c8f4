"""Quality filtering using two base rules on word counts, followed by a calibrated classifier over hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.llm.batches import (
    Columns,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from chargetrace.llm.linear import (
    Features,
    collect_features,
    deduplicate_labels,
    minimize,
    sample_ids,
    sample_texts,
    sigmoid,
)
from chargetrace.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from chargetrace.llm.words import Words, hash_rows, mix_hash, factorize, is_char_start

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9
MAX_TRAINING_ROWS = 5_000

_HASH_BITS = 18
_NUM_FEATURES = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing term for scaling features by mean frequency, which keeps common n-grams from outweighing informative ones.
_RARE_FREQUENCY = 1e-3
_L2_PENALTY = 1e-5
_MAX_ITERATIONS = 60
_TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityModel:
    """A calibrated logistic model over n-gram frequencies. With all-zero weights, it predicts a constant."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Ragged, words: Words) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        ngrams = _hash_ngrams(texts, words)
        weight_sums = sum(
            ngram.sums(self.weights.take(ngram.values)) for ngram in ngrams
        )
        return sigmoid(
            self.bias
            + weight_sums / np.maximum(sum(ngram.lengths for ngram in ngrams), 1)
        )


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit logistic regression on up to ``max_rows`` documents with a ``quality`` label (1 means good).

    Trains only on documents that pass the base rules, since the rest are rejected regardless of score. One model is fit
    on each of two folds, and their average is calibrated on the out-of-fold predictions (Platt, 1999). Null labels are
    ignored. A sample missing either class yields a constant model, and an empty sample yields one that keeps everything.
    """
    texts = sample_texts(
        docs, sample_ids(deduplicate_labels(labels, "quality"), max_rows)
    )
    features, is_good = collect_features(texts, _compute_ngram_frequencies)
    passed = features.columns.lengths > 0
    columns = Ragged(
        features.columns.values, lengths_to_offsets(features.columns.lengths[passed])
    )
    is_good = is_good[passed]
    features = Features(columns, features.amounts)
    n_good = is_good.sum()
    n_bad = len(is_good) - is_good.sum()
    if min(n_good, n_bad) < 2:
        return QualityModel(
            np.zeros(_NUM_FEATURES, np.float32),
            float(np.log((n_good + 1) / (n_bad + 1))),
        )

    all_rows = np.ones(len(is_good), bool)
    first_fold = is_good.argsort(kind="stable").argsort() % 2 == 0
    scale = 1 / np.sqrt(
        features.column_sums(all_rows / len(is_good), _NUM_FEATURES) + _RARE_FREQUENCY
    )
    margins = np.empty(len(is_good))
    mean_params = np.zeros(_NUM_FEATURES + 1)
    for train_mask in (first_fold, ~first_fold):
        params = _fit_logistic(features, is_good, train_mask, scale, _L2_PENALTY)
        margins[~train_mask] = features.dot(params[:-1])[~train_mask] + params[-1]
        mean_params += params / 2
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    margin_column = Ragged(
        np.zeros(len(is_good), np.int32), np.arange(len(is_good) + 1)
    )
    slope, intercept = _fit_logistic(
        Features(margin_column, margins), targets, all_rows, np.ones(1), 0.0
    )
    return QualityModel(
        (slope * mean_params[:-1]).astype(np.float32),
        float(slope * mean_params[-1] + intercept),
    )


def apply_base_rules(docs: DataFrame) -> DataFrame:
    """Add statistics over the full ``text`` and a ``base_failed`` flag (under 50 words, or more than half repeated).

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by
    a word trigram that occurs more than once in the text). Null text is treated as empty.
    """

    def compute_stats(texts: pa.Array) -> Columns:
        text_bytes = Ragged.of_bytes(texts)
        return _compute_text_stats(text_bytes, Words.of(text_bytes))

    return with_derived_columns(
        docs, compute_stats, _TEXT_STATS_SCHEMA, text_or_empty()
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add the ``apply_base_rules`` columns, a ``quality_score`` probability, a ``grade`` and a ``kept`` flag.

    A document is kept if it passes the base rules and scores at least ``min_score``. Kept documents are graded ``high``
    at 0.9 or above and ``fair`` below that; all others are ``low``. Null and empty texts fail the base rules, and even
    very long texts are scored on the mean over all their n-grams. Rows are scored independently, with no shuffle or
    filtering, and empty input yields empty output. Other columns are preserved unless an output column overwrites them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        text_bytes = Ragged.of_bytes(texts)
        words = Words.of(text_bytes)
        stats = _compute_text_stats(text_bytes, words)
        score = broadcast_model.value.probabilities(text_bytes, words)
        keep_mask = ~stats[-1] & (score >= min_score)
        return [
            *stats,
            score,
            np.where(
                keep_mask,
                np.where(score >= HIGH_QUALITY_THRESHOLD, "high", "fair"),
                "low",
            ),
            keep_mask,
        ]

    return with_derived_columns(
        docs,
        score_batch,
        f"{_TEXT_STATS_SCHEMA}, quality_score double, grade string, kept boolean",
        text_or_empty(),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    row_col = temp_column_name()
    assessed = assess_quality(
        docs.select(F.struct("*").alias(row_col), "text"), model, min_score
    )
    return assessed.where("kept").select(f"{row_col}.*")


def _compute_text_stats(texts: Ragged, words: Words) -> list[np.ndarray]:
    n_words = words.starts.lengths
    n_repeat_words = _count_repeated_words(words)
    word_bytes = np.diff(words.spellings.offsets[words.starts.offsets])
    word_chars = word_bytes - _count_masked_bytes(texts, ~is_char_start(texts.values))
    n_symbols = _count_masked_bytes(texts, _IS_SYMBOL.take(texts.values))
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return [
        n_words,
        word_chars,
        n_symbols,
        _count_repeated_lines(texts, words),
        n_repeat_words,
        base_failed,
    ]


def _count_masked_bytes(texts: Ragged, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(texts.offsets))


def _count_repeated_lines(texts: Ragged, words: Words) -> np.ndarray:
    lines = pc.split_pattern(texts.to_binary(), b"\n")
    row_idx, (line_ids, unique_lines) = (
        lines.value_parent_indices().to_numpy(),
        factorize(lines.flatten()),
    )
    # Account for the newline byte after every line except the last in each text.
    starts = lengths_to_offsets(
        pc.binary_length(lines.flatten()).to_numpy() + 1
    ) - np.append(row_idx, len(texts))
    has_word = np.diff(words.starts.values.searchsorted(starts)) > 0
    keys = np.sort((row_idx * len(unique_lines) + line_ids)[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(unique_lines), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    Builds collision-free trigram ids one word at a time, pruning prefixes that occur only once.
    """
    word_ids = words.numbers
    starts = np.flatnonzero(word_ids.room() >= 3)
    prefix_ids = word_ids.row_numbers()[starts]
    for offset in range(3):
        prefix_ids = factorize(prefix_ids << 32 | word_ids.values[starts + offset])[0]
        repeated_idx = np.flatnonzero(np.bincount(prefix_ids)[prefix_ids] > 1)
        starts = starts[repeated_idx]
        prefix_ids = prefix_ids[repeated_idx]
    is_repeated = np.zeros(len(word_ids.values), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return _count_masked_bytes(word_ids, is_repeated)


def _hash_ngrams(texts: Ragged, words: Words) -> list[Ragged]:
    """Hash each text's word unigrams, word bigrams and byte trigrams to feature indices."""
    hashes = hash_rows(words.vocabulary).take(words.numbers.values)
    unigrams, bigrams = (
        (x >> 64 - _HASH_BITS).view(np.int64)
        for x in (hashes, mix_hash(3 * hashes + np.roll(hashes, -1)))
    )
    padded = np.append(texts.values, np.zeros(4, np.uint8))
    byte_trigrams = (
        np.ndarray(len(texts.values), "<u4", padded, strides=(1,)) & 0xFFFFFF
    )
    byte_trigrams *= _HASH_MULTIPLIER
    byte_trigrams >>= 32 - _HASH_BITS
    word_offsets = words.starts.offsets
    return [
        Ragged(unigrams, word_offsets),
        _trim_boundary_ngrams(Ragged(bigrams, word_offsets), 1),
        _trim_boundary_ngrams(Ragged(byte_trigrams, texts.offsets), 2),
    ]


def _trim_boundary_ngrams(ngrams: Ragged, count: int) -> Ragged:
    """Drop the last ``count`` n-grams of each text, which cross the boundary into the next text."""
    lengths = np.maximum(ngrams.lengths - count, 0)
    keep_mask = np.ones(len(ngrams.values), bool)
    keep_mask[
        concat_ranges(ngrams.offsets[:-1] + lengths, ngrams.lengths - lengths)
    ] = False
    return Ragged(ngrams.values[keep_mask], lengths_to_offsets(lengths))


def _compute_ngram_frequencies(texts: pa.Array) -> Features:
    """Compute the relative frequencies of each text's hashed n-grams. Texts failing the base rules get no features."""
    text_bytes = Ragged.of_bytes(texts)
    words = Words.of(text_bytes)
    ngrams = _hash_ngrams(text_bytes, words)
    base_failed = _compute_text_stats(text_bytes, words)[-1]
    order = np.concatenate([ngram.row_numbers() for ngram in ngrams]).argsort(
        kind="stable"
    )
    all_ngrams = Ragged(
        np.concatenate([ngram.values for ngram in ngrams])[order],
        sum(ngram.offsets for ngram in ngrams),
    )
    counts = Features.count(all_ngrams.where(~base_failed.repeat(all_ngrams.lengths)))
    return Features(
        counts.columns,
        counts.amounts / all_ngrams.lengths.repeat(counts.columns.lengths),
    )


def _fit_logistic(
    features: Features,
    targets: np.ndarray,
    train_mask: np.ndarray,
    scale: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize mean logistic loss on the rows in ``train_mask`` and return the weights followed by the bias.

    L2 regularization applies to each weight in units of its feature's ``scale``.
    """
    sample_weights = train_mask / train_mask.sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = features.dot(scale * weights) + params[-1]
        loss = sample_weights @ (
            np.logaddexp(0, margins) - targets * margins
        ) + l2_penalty / 2 * (weights @ weights)
        margin_grads = sample_weights * (sigmoid(margins) - targets)
        return loss, np.append(
            scale * features.column_sums(margin_grads, len(scale))
            + l2_penalty * weights,
            margin_grads.sum(),
        )

    return minimize(objective, np.zeros(len(scale) + 1), _MAX_ITERATIONS) * np.append(
        scale, 1
    )
