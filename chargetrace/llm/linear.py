"""Shared utilities for the text classifiers: sparse features, optimisers and training data sampling."""

from array import array
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.llm.batches import Columns, map_text_slices, text_or_empty
from chargetrace.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    iter_batch_slices,
)

_NUM_FOLDS = 5
_NUM_FETCHES = 8
_BLOCK_VALUES = 1 << 18
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class Features:
    """A sparse CSR matrix with one row per text: ``columns`` holds the column indices and ``amounts`` their values."""

    columns: Ragged
    amounts: np.ndarray

    @classmethod
    def count(cls, occurrences: Ragged) -> Self:
        """Count the occurrences of each column index in each row."""
        keys = np.sort(occurrences.row_numbers() << 32 | occurrences.values)
        offsets = run_offsets(keys)
        columns = Ragged(
            (keys[offsets[:-1]] & 0xFFFFFFFF).astype(np.int32),
            offsets.searchsorted(occurrences.offsets),
        )
        return cls(columns, np.diff(offsets).astype(np.float32))

    def __len__(self) -> int:
        return len(self.columns)

    def __getitem__(self, rows: slice) -> Self:
        start, stop = self.columns.offsets[[rows.start, rows.stop]]
        return type(self)(self.columns[rows], self.amounts[start:stop])

    def select(self, columns: np.ndarray, num_columns: int) -> Self:
        """Select ``columns``, which must be in ascending order, and reindex them from 0."""
        column_mask = np.zeros(num_columns, bool)
        column_mask[columns] = True
        indices = np.flatnonzero(column_mask[self.columns.values])
        reindexed = Ragged(
            columns.searchsorted(self.columns.values[indices]),
            indices.searchsorted(self.columns.offsets),
        )
        return type(self)(reindexed, self.amounts[indices])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        sums = np.empty(len(self))
        for rows, block in self._blocks():
            sums[rows] = block.columns.sums(
                weights.take(block.columns.values) * block.amounts
            )
        return sums

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        sums = np.zeros(num_columns)
        for rows, block in self._blocks():
            np.add.at(
                sums,
                block.columns.values,
                row_weights[rows].repeat(block.columns.lengths) * block.amounts,
            )
        return sums

    def _blocks(self) -> Iterator[tuple[slice, Self]]:
        """Iterate over blocks of rows to avoid allocating temporary arrays as large as the matrix."""
        return (
            (rows, self[rows])
            for rows in iter_batch_slices(self.columns.lengths, _BLOCK_VALUES)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise an objective that returns its value and gradient, using L-BFGS (Liu and Nocedal, 1989)."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while -(gradient @ direction) > 1e-10:
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction = direction / 4
        else:
            break
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from all training. Null ids are not held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0,
        F.lit(False),
    )


def deduplicate_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Rows with a null id or label are dropped, and conflicts resolve to 1."""
    valid_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    return valid_df.groupBy("doc_id").agg(
        F.max((F.col(label_col).cast("int") == 1).cast("int")).alias("label")
    )


def sample_ids(rows: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows deterministically by a hash of ``doc_id``."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def sample_texts(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return ``label`` and ``text`` for the documents in ``sample_df``, a bounded sample of ``doc_id`` and ``label``.

    The sample is broadcast to avoid shuffling unsampled texts. Texts are deduplicated per label so that a large group
    of duplicates cannot dominate training. If several texts share an id, only one is kept.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text")
        .distinct()
    )


def collect_features(
    texts_df: DataFrame, featurize: Callable[[pa.Array], Features]
) -> tuple[Features, np.ndarray]:
    """Collect the features and labels of sampled texts to the driver, in an order independent of input partitioning.

    Partitions are streamed directly into the output arrays to avoid holding a second copy in memory.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = featurize(batch["text"])
        values = Ragged(features.amounts.astype(np.float32), features.columns.offsets)
        return [
            batch["label"],
            batch["digest"],
            features.columns.to_binary(),
            values.to_binary(),
        ]

    texts_df = texts_df.select("label", F.xxhash64("text").alias("digest"), "text")
    features_df = map_text_slices(
        texts_df,
        "text",
        featurize_batch,
        "label int, digest long, columns binary, amounts binary",
    )
    labels = []
    lengths = []
    columns = array("i")
    values = array("f")
    for row in (
        features_df.repartition(_NUM_FETCHES, "digest")
        .sortWithinPartitions("digest", "label")
        .toLocalIterator()
    ):
        labels.append(row.label)
        lengths.append(len(row.columns) // columns.itemsize)
        columns.frombytes(row.columns)
        values.frombytes(row.amounts)
    return Features(
        Ragged(np.asarray(columns), lengths_to_offsets(lengths)), np.asarray(values)
    ), np.array(labels, np.int64)
