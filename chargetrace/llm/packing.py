"""Best-fit packing of documents into as few training sequences as possible, splitting only those over capacity.

The packing plan is built from the length histogram alone, which has at most ``capacity`` rows. Each piece is
then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    Columns,
    column_ddl,
    map_text_slices,
    materialize_to_storage,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from chargetrace.llm.packing_plan import Configuration, plan_bins
from chargetrace.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from chargetrace.llm.tokenizer import TOKENIZER_SLICE_BYTES, get_document_encoder
from chargetrace.operators.skew import get_parallelism

SEQUENCE_TOKENS = 2048


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary, little-endian uint32). Null text is treated as empty and yields a single one-token piece. Rows with null or
    duplicate ids are processed normally, empty input yields no pieces, and other columns are ignored.
    """
    if capacity < 1:
        raise InputError("capacity must be at least 1")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = get_document_encoder(broadcast_tokenizer.value).encode(
            batch["text"], end_id
        )
        n_pieces = -(-token_ids.lengths // capacity)
        row_idx = np.arange(len(token_ids)).repeat(n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = token_ids.lengths[row_idx] - capacity * (
            n_pieces[row_idx] - 1 - piece_idx
        )
        length = np.minimum(stop, capacity)
        pieces = Ragged(token_ids.values, lengths_to_offsets(length))
        return [
            batch["doc_id"].take(row_idx),
            piece_idx,
            stop - length,
            length,
            pieces.to_binary(),
        ]

    texts = docs.select(F.col("doc_id").alias("doc_id"), text_or_empty().alias("text"))
    schema = (
        f"{column_ddl(texts, 'doc_id')}, piece int, start long, length long, ids binary"
    )
    return map_text_slices(texts, "text", split_batch, schema, TOKENIZER_SLICE_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are preserved unless an
    output column overwrites them. Pieces of equal length are interchangeable, and duplicate rows each get a slot.
    """
    salt_col = temp_column_name()
    rank_col = temp_column_name()
    # Rank within salted groups to handle skew: most pieces may have the same length, such as the capacity. Ids can be
    # skewed too, so the salt includes the partition id and must be materialized before it is read more than once.
    salt_hash = F.xxhash64("doc_id", "piece", F.spark_partition_id())
    salted = materialize_to_storage(
        pieces.withColumn(
            salt_col, F.pmod(salt_hash, F.lit(get_parallelism(pieces.sparkSession)))
        ),
        "pieces",
    )
    demand = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in salted.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise InputError(
            f"{demand[0]} pieces do not have a length from 1 to {capacity}"
        )
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _Slots(plan_bins(demand), demand)
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, preceding_count.alias(rank_col))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
        )
        - 1
    )
    ranked = salted.join(group_offsets, ["length", salt_col]).select(
        salted["*"], (F.col(rank_col) + local_rank).alias(rank_col)
    )

    def locate_slots(lengths: pa.Array, ranks: pa.Array) -> Columns:
        return broadcast_slots.value.locate(lengths.to_numpy(), ranks.to_numpy())

    return with_derived_columns(
        ranked, locate_slots, "sequence_id long, offset long", "length", rank_col
    ).drop(salt_col, rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = [
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    ]
    return packed.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)


class _Slots:
    """An index of a packing plan's slots, sorted by length. Each run covers one (configuration, length) pair."""

    def __init__(self, plan: Counter[Configuration], demand: np.ndarray) -> None:
        runs, sequence_id = [], 0
        for configuration, n_sequences in sorted(plan.items()):
            offset = 0
            for length, count in configuration:
                runs.append((length, sequence_id, offset, count, n_sequences * count))
                offset += length * count
            sequence_id += n_sequences
        _, self._sequence, self._offset, self._times, sizes = (
            np.array(sorted(runs), np.int64).reshape(-1, 5).T
        )
        self._first_of_run = lengths_to_offsets(sizes)
        self._first_of_length = lengths_to_offsets(demand)

    def locate(self, lengths: np.ndarray, ranks: np.ndarray) -> Columns:
        """Return the sequence id and offset of the slot for each (length, rank) pair."""
        slot_idx = self._first_of_length[lengths] + ranks
        run_idx = self._first_of_run.searchsorted(slot_idx, "right") - 1
        sequence_idx, position = np.divmod(
            slot_idx - self._first_of_run[run_idx], self._times[run_idx]
        )
        return [
            self._sequence[run_idx] + sequence_idx,
            self._offset[run_idx] + position * lengths,
        ]
