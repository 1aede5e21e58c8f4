"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

No document is assumed to be negative (non-toxic). Unlabelled text is toxic with probability equal to the class prior,
so the negative risk is the loss on unlabelled text minus the prior times the loss on confirmed positives. Overfitting
the positives drives this estimate below zero, which is impossible for a true loss, so the gradient is reversed there.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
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
from chargetrace.llm.words import Words, hash_rows, mix_hash

MAX_CONFIRMED_ROWS = 3_000
MAX_UNLABELLED_ROWS = 9_000
TOXICITY_THRESHOLD = 0.5

_HASH_BITS = 22
_NUM_FEATURES = 1 << _HASH_BITS
# Word prefixes of these lengths are also features, so inflected forms are recognised.
_STEM_LENGTHS = (4, 5, 6)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNDAMPED_COUNT = 3
_SHORT_TEXT_WORDS = 100
_LONG_TEXT_WORDS = 500
# Longer texts are scored in sliding windows. Any passage no longer than the stride fits entirely in one window.
_WINDOW_STRIDE = _LONG_TEXT_WORDS // 2
# Feature selection thresholds: the estimated toxic share of texts with the feature, and its z-score against the prior.
_MIN_TOXIC_SHARE = 0.3
_MIN_DEVIATIONS = 4
# The L2 penalty is this value divided by the number of confirmed toxic texts.
_REG_PARAM = 0.1
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model over the hashed features that discriminate toxic from non-toxic text."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means the full text or one of its windows is more likely toxic.

        With many clean windows some look toxic by chance, so the text's prior odds are split among them by length.
        """
        is_selected = np.zeros(_NUM_FEATURES, bool)
        is_selected[self.columns] = True
        words, word_features = _tokenize_and_hash(texts)
        word_features, (windows, offsets) = word_features.where(
            is_selected[word_features.values]
        ), _sliding_windows(words)
        max_window_margins = np.maximum.reduceat(
            self._evidence(windows, word_features), offsets
        )
        max_window_margins -= np.log(np.maximum(words.lengths / _LONG_TEXT_WORDS, 1))
        return sigmoid(
            self.bias
            + np.maximum(self._evidence(words, word_features), max_window_margins)
        )

    def _evidence(self, words: Ragged, word_features: Ragged) -> np.ndarray:
        features = _damped_counts(words, word_features)
        weights = self.weights[self.columns.searchsorted(features.columns.values)]
        return features.columns.sums(weights * features.amounts)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = MAX_CONFIRMED_ROWS,
    max_unlabelled: int = MAX_UNLABELLED_ROWS,
) -> ToxicityModel:
    """Train a model with each ``doc_id`` in ``confirmed`` as a positive. ``prior`` is the fraction of toxic documents.

    Samples up to ``max_confirmed`` positives and up to ``max_unlabelled`` rows from all documents. If either sample is
    empty or no feature discriminates between them, the model scores every text at the prior.
    """
    if not 0 < prior < 1:
        raise InputError("prior must lie between 0 and 1")
    positives = sample_ids(confirmed.select("doc_id"), max_confirmed).withColumn(
        "label", F.lit(1)
    )
    unlabelled = sample_ids(docs.select("doc_id"), max_unlabelled).withColumn(
        "label", F.lit(0)
    )
    features, labels = collect_features(
        sample_texts(docs, positives.union(unlabelled)), _extract_features
    )
    columns = _select_features(features, labels == 1, prior)
    params = np.append(np.zeros(len(columns)), np.log(prior / (1 - prior)))
    if len(columns):
        features = features.select(columns, _NUM_FEATURES)
        params = minimize(
            lambda x: non_negative_risk(x, features, labels == 1, prior),
            params,
            _MAX_ITERATIONS,
        )
    return ToxicityModel(columns, params[:-1], float(params[-1]))


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_confirmed: int = MAX_CONFIRMED_ROWS,
    max_unlabelled: int = MAX_UNLABELLED_ROWS,
) -> ToxicityModel:
    """Train a model from a labelled random sample. Rows where ``toxic`` is 0 are used only to estimate the prior."""
    reviewed = deduplicate_labels(labels, "toxic")
    n_toxic, n_reviewed = reviewed.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    # Smooth the estimate so the prior defaults to 0.1 when there are no labels.
    prior = (n_toxic + 0.1) / (n_reviewed + 1)
    return train_toxicity(
        docs, reviewed.where("label = 1"), prior, max_confirmed, max_unlabelled
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` for each full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null and empty texts score the same as a text with no selected features. Texts over 500 words get the higher of the
    full-text score and the top 500-word window score, whose log odds are reduced by the log of the window count.
    Every row is kept and scored from its text alone, without a shuffle, and empty input produces empty output. Other
    columns are preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        scores = model_broadcast.value.scores(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_derived_columns(
        docs, score_batch, "score double, predicted int", text_or_empty()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out rows predicted to be toxic and return the rest unchanged."""
    row_col = temp_column_name()
    scored = score_toxicity(
        docs.select(F.struct("*").alias(row_col), "text"), model, threshold
    )
    return scored.where("predicted = 0").select(f"{row_col}.*")


def non_negative_risk(
    params: np.ndarray, features: Features, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised logistic risk and its gradient. ``params`` holds the weights followed by the bias."""
    weights = params[:-1]
    penalty = _REG_PARAM / is_positive.sum()
    margins = features.dot(weights) + params[-1]
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    if negative_weights @ np.logaddexp(0, margins) < 0:
        negative_weights = -negative_weights
    risk = positive_weights @ np.logaddexp(
        0, -margins
    ) + negative_weights @ np.logaddexp(0, margins)
    margin_grads = negative_weights * sigmoid(margins) - positive_weights * sigmoid(
        -margins
    )
    gradient = np.append(
        features.column_sums(margin_grads, len(weights)) + penalty * weights,
        margin_grads.sum(),
    )
    return risk + penalty / 2 * (weights @ weights), gradient


def _select_features(
    features: Features, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the feature columns significantly overrepresented in positive texts compared with unlabelled ones."""
    if is_positive.all() or not is_positive.any():
        return np.empty(0, np.int64)
    binary_features = Features(
        features.columns, np.broadcast_to(1.0, len(features.amounts))
    )
    positive_doc_freq = binary_features.column_sums(is_positive, _NUM_FEATURES)
    columns = np.flatnonzero(positive_doc_freq > 1)
    est_toxic_freq = (
        prior * (~is_positive).sum() * positive_doc_freq[columns] / is_positive.sum()
    )
    doc_freq = np.maximum(
        binary_features.column_sums(~is_positive, _NUM_FEATURES)[columns],
        est_toxic_freq,
    )
    is_significant = est_toxic_freq - prior * doc_freq >= _MIN_DEVIATIONS * np.sqrt(
        doc_freq * prior * (1 - prior)
    )
    return columns[
        (est_toxic_freq >= _MIN_TOXIC_SHARE * (doc_freq + 1)) & is_significant
    ]


def _extract_features(texts: pa.Array) -> Features:
    """Return one row of training features per text. Labels do not locate the toxic span, so the full text is used."""
    return _damped_counts(*_tokenize_and_hash(texts))


def _tokenize_and_hash(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word ids of each lower-cased text, and the hashed feature columns of each word and its stems."""
    text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
    words = Words.of(text_bytes, _IS_WORD_BYTE.take(text_bytes.values))
    vocab = words.vocabulary.to_binary().cast(pa.string())
    stems = [
        mix_hash(
            hash_rows(Ragged.of_bytes(pc.utf8_slice_codeunits(vocab, 0, size))) + size
        )
        for size in _STEM_LENGTHS
    ]
    columns = (
        np.stack([hash_rows(words.vocabulary), *stems], axis=1) >> 64 - _HASH_BITS
    ).view(np.int64)
    return words.numbers, Ragged(
        columns.ravel(), columns.shape[1] * np.arange(len(columns) + 1)
    )


def _sliding_windows(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return overlapping windows covering each text, the last aligned to its end, and each text's first window index."""
    max_shifts = np.maximum(words.lengths - _LONG_TEXT_WORDS, 0)
    counts = 1 + (max_shifts + _WINDOW_STRIDE - 1) // _WINDOW_STRIDE
    shifts = np.minimum(
        _WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts),
        max_shifts.repeat(counts),
    )
    starts = words.offsets[:-1].repeat(counts) + shifts
    lengths = (words.lengths - max_shifts).repeat(counts)
    return (
        Ragged(
            words.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        ),
        lengths_to_offsets(counts)[:-1],
    )


def _damped_counts(words: Ragged, word_features: Ragged) -> Features:
    """Return each row's feature counts with sublinear scaling and length normalisation.

    Longer rows have more chance matches, so they are damped more. Rows longer than a window use per-window averages.
    """
    occurrences = word_features.take(words.values)
    raw_counts = Features.count(
        Ragged(occurrences.values, occurrences.offsets[words.offsets])
    )
    n_words = words.lengths.repeat(raw_counts.columns.lengths)
    counts = raw_counts.amounts * np.minimum(_LONG_TEXT_WORDS / n_words, 1)
    damping = (
        n_words.clip(_SHORT_TEXT_WORDS, _LONG_TEXT_WORDS) / _SHORT_TEXT_WORDS
    ) ** 0.25
    return Features(
        raw_counts.columns,
        np.minimum(counts, np.sqrt(_UNDAMPED_COUNT * counts)) / damping,
    )
