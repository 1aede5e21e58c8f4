"""Byte-level byte-pair encoding (BPE) over overlapping chunks, and decoding.

A text is split into overlapping chunks that are pre-tokenised independently, so a long text is spread across tasks. A
chunk may begin inside a pre-token, so its first boundaries can be wrong. From the first boundary it shares with the
previous chunk, both scans are in the same state. The chunks are stitched there, and the pre-tokens are then encoded.
"""

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    SLICE_BYTES,
    Columns,
    column_ddl,
    map_partitions,
    map_text_slices,
    text_or_empty,
)
from chargetrace.llm.ragged import Ragged, lengths_to_offsets, iter_batch_slices
from chargetrace.llm.workers import get_or_build_cached
from chargetrace.operators.skew import repartition_for_compute

# GPT-2 style pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Ignore boundaries this close to the end of a chunk, since the text that follows could move them.
_LOOKAHEAD = 4
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and pre-tokenisation settings. ``size`` and ``overlap`` are in characters and never affect the ids.

    ``pattern`` must match at every position, have no capture groups or lookbehind, and look ahead at most three
    characters beyond a match.
    """

    size: int = 1 << 14
    overlap: int = 256
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if self.size < 1 or self.overlap < 0:
            raise InputError(
                "The chunk size must be positive and the overlap must not be negative"
            )

    def chunks(self, text: str) -> list[str]:
        """Split ``text`` into chunks that start every ``size`` characters and overlap by ``overlap`` characters."""
        starts = range(0, max(1, len(text) - self.overlap), self.size)
        return [text[start : start + self.size + self.overlap] for start in starts]

    def stitch(
        self, chunks: Sequence[str], piece_lengths: Sequence[np.ndarray]
    ) -> Iterator[str]:
        """Yield the pre-tokens of the full text, given its chunks and their pre-token lengths.

        If two chunks share no boundary, e.g. inside a pre-token longer than the overlap, scanning resumes from the last
        confirmed boundary until it reaches a boundary of a later chunk.
        """
        text = "".join(chunk[: self.size] for chunk in chunks[:-1]) + chunks[-1]
        match, confirmed_bounds = regex.compile(self.pattern).match, [0]
        for chunk_idx, (chunk, lengths) in enumerate(zip(chunks, piece_lengths)):
            chunk_start = chunk_idx * self.size
            bounds = chunk_start + lengths_to_offsets(lengths)
            if chunk_idx < len(chunks) - 1:
                bounds = bounds[bounds <= chunk_start + len(chunk) - _LOOKAHEAD]
            while (idx := bounds.searchsorted(confirmed_bounds[-1])) < len(bounds):
                if bounds[idx] == confirmed_bounds[-1]:
                    confirmed_bounds += bounds[idx + 1 :].tolist()
                    break
                confirmed_bounds.append(match(text, confirmed_bounds[-1]).end())
            yield from (text[start:end] for start, end in pairwise(confirmed_bounds))
            del confirmed_bounds[:-1]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token as ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def encode_documents(
    docs: DataFrame, ranks_path: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, using a file with one Base64 token and its rank per line.

    There are no special tokens. A null or empty text has no ids. Rows with a null or duplicate id are encoded normally,
    empty input gives empty output, and other columns are ignored. A text that fits in one chunk is encoded without a
    shuffle; the chunks of a longer text are pre-tokenised in parallel.
    """
    ranks_bc = _broadcast_ranks(docs, ranks_path)
    texts = docs.select(F.col("doc_id").alias("doc_id"), text_or_empty().alias("text"))
    fits_one_chunk = F.octet_length("text") <= chunking.size + chunking.overlap
    schema = f"{column_ddl(texts, 'doc_id')}, ids array<int>"

    def encode_unchunked(batch: pa.RecordBatch) -> Columns:
        split = regex.compile(chunking.pattern).findall
        return [
            batch["doc_id"],
            _get_cached_vocabulary(ranks_bc).encode(
                map(split, batch["text"].to_pylist())
            ),
        ]

    def encode_chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (doc_id, _), group in groupby(
            rows, lambda row: (row["doc_id"].as_py(), row["digest"].as_py())
        ):
            chunks, lengths, n_copies = _deduplicate_chunks(group)
            yield from repeat(
                [
                    [doc_id],
                    _get_cached_vocabulary(ranks_bc).encode(
                        [chunking.stitch(chunks, lengths)]
                    ),
                ],
                n_copies,
            )

    pretokenized = _pretokenize_chunks(texts.where(~fits_one_chunk), chunking)
    sorted_chunks = repartition_for_compute(
        pretokenized, "doc_id", "digest"
    ).sortWithinPartitions("doc_id", "digest", "number")
    encoded_short_docs = map_text_slices(
        texts.where(fits_one_chunk), "text", encode_unchunked, schema
    )
    return encoded_short_docs.unionByName(
        map_partitions(sorted_chunks, encode_chunked, schema)
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``ids`` with ``decoded``, the concatenated raw token bytes, which may not be valid UTF-8.

    Null ids and null lists produce no bytes; an id missing from the rank file raises an error. Other columns are
    preserved, except that an existing ``decoded`` column is overwritten.
    """
    ranks_bc = _broadcast_ranks(encoded, ranks_path)
    df = encoded.drop("decoded")
    passthrough_schema = df.drop("ids").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab = _get_cached_vocabulary(ranks_bc).tokens
        for batch in batches:
            for part in iter_batch_slices(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                ids = batch["ids"][part]
                tokens = vocab.take(ids.flatten())
                if tokens.null_count > ids.flatten().null_count:
                    raise InputError("An id is missing from the rank file")
                data = Ragged.of_bytes(tokens)
                decoded = Ragged(
                    data.values,
                    data.offsets[
                        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
                    ],
                )
                yield [*batch[part].drop_columns("ids").columns, decoded.to_binary()]

    return map_partitions(
        df, decode, passthrough_schema.toNullable().add("decoded", "binary").toDDL()
    )


def _pretokenize_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split texts into chunks, repartition them across the cluster, and add each chunk's pre-token ``lengths``."""
    schema = f"{column_ddl(texts, 'doc_id')}, digest long, number int, text string"

    def explode_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = pa.array([chunking.chunks(text) for text in batch["text"].to_pylist()])
        row_indices = chunks.value_parent_indices().to_numpy()
        chunk_indices = (
            np.arange(len(row_indices)) - chunks.offsets.to_numpy()[row_indices]
        )
        return [
            batch["doc_id"].take(row_indices),
            batch["digest"].take(row_indices),
            chunk_indices,
            chunks.flatten(),
        ]

    def pretokenize(batch: pa.RecordBatch) -> Columns:
        split = regex.compile(chunking.pattern).findall
        return [
            *batch.columns,
            [
                np.fromiter(map(len, split(chunk)), np.int32)
                for chunk in batch["text"].to_pylist()
            ],
        ]

    chunks = map_text_slices(
        texts.withColumn("digest", F.xxhash64("text")), "text", explode_chunks, schema
    )
    return map_text_slices(
        repartition_for_compute(chunks, "doc_id", "digest", "number"),
        "text",
        pretokenize,
        f"{schema}, lengths array<int>",
    )


def _deduplicate_chunks(
    rows: Iterable[pa.StructScalar],
) -> tuple[list[str], list[np.ndarray], int]:
    """Return a document's chunks, their pre-token lengths and its copy count. Duplicates are counted, not buffered."""
    chunks, lengths, count = [], [], 0
    for count, row in enumerate(rows, 1):
        if row["number"].as_py() == len(chunks):
            chunks.append(row["text"].as_py())
            lengths.append(row["lengths"].values.to_numpy().copy())
    return chunks, lengths, count // len(chunks)


class _Vocabulary(dict[str, bytes]):
    """Holds ``tokens`` indexed by id and caches the packed ids of pre-tokens, running BPE merges on a cache miss."""

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        fields = rank_file.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        by_rank = {rank: token for token, rank in self._ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge_pairs(piece.encode(), self._ranks)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, texts: Iterable[Iterable[str]]) -> pa.Array:
        """Return a list of token ids for each pre-tokenised text."""
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        return (
            Ragged.of_bytes(pa.array(packed, pa.large_binary()))
            .view(np.int32)
            .to_lists()
        )


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def _get_cached_vocabulary(ranks_bc: Broadcast) -> _Vocabulary:
    return get_or_build_cached(_Vocabulary, ranks_bc.value)
