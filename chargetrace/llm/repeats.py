"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A *repeat* is a fixed-length byte window that occurs more than once in the corpus; a *passage* is the word-level
equivalent. A suffix array of the whole corpus would not fit on one machine, so windows are sharded by an anchor that
identical windows share:

1. Split texts into segments with one anchor each. Only their hashes and positions are stored and shuffled.
2. Deduplicate and count the segments, so that a shard holds each segment once regardless of how often it occurs.
3. Fetch the text of unresolved shards and build a suffix array for each, in which identical windows are adjacent.
4. Recursively split oversized shards, such as that of a passage quoted in many contexts, using longer anchors.

The byte and word searches run through these steps together, so the word search needs no extra scans of the texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chargetrace.errors import InputError
from chargetrace.llm.anchors import split_into_segments
from chargetrace.llm.batches import (
    Columns,
    document_key,
    map_partitions,
    materialize_to_storage,
    text_or_empty,
    iter_text_slices,
    temp_column_name,
    rebatch_by_key,
    with_derived_columns,
)
from chargetrace.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
)
from chargetrace.llm.suffix_array import MAX_SYMBOLS, build_suffix_arrays
from chargetrace.llm.symbols import ByteSymbols, WordSymbols
from chargetrace.llm.words import is_char_start
from chargetrace.operators.skew import skew_join, get_parallelism

MIN_BYTES = 400
PASSAGE_WORDS = 51
SHARD_SIZE = 1 << 15
# Approximate bytes per word, used to size word shards so they hold about as much text as byte shards.
_WORD_BYTES = 8
_MAX_WINDOW = 100_000
_MAX_SHARD_SIZE = 1 << 20
_COMPARE_BATCH_SYMBOLS = 1 << 20
_BYTES, _WORDS = range(2)
_KIND_EXPR = "INT(anchor & 1)"
_RUNS_SCHEMA = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class _SearchConfig:
    """Window length and maximum shard size of a search, in symbols. The lowest bit of each anchor encodes ``kind``."""

    kind: int
    symbols: type[ByteSymbols]
    window: int
    shard_size: int

    def __post_init__(self) -> None:
        if (
            not 1 <= self.window <= _MAX_WINDOW
            or not 1 <= self.shard_size <= _MAX_SHARD_SIZE
        ):
            raise InputError(
                f"A window must be from 1 to {_MAX_WINDOW} long and a shard from 1 to {_MAX_SHARD_SIZE}"
            )

    def too_large(self, level: int) -> Column:
        """Return a predicate matching oversized shards of this kind that the next level's anchors can split."""
        splittable = level + 1 < len(self.symbols.anchor_sizes(self.window))
        return F.expr(
            f"{_KIND_EXPR} = {self.kind} AND shard_size > {self.shard_size} AND {splittable}"
        )


def annotate_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    *,
    cut_passages: bool = True,
    whole_characters: bool = False,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Find repeated substrings in ``text`` and add the ``removed``, ``passages`` and ``kept`` columns.

    ``removed`` holds the ``start`` and ``stop`` of each maximal run of removed bytes, and ``kept`` the remaining bytes.
    Every occurrence of a repeat of ``min_bytes`` is removed, including overlapping occurrences and those within one
    document; matches never cross document boundaries. ``passages`` holds the byte ranges covered by repeats of
    ``min_words`` words, ignoring whitespace differences. These are also removed unless ``cut_passages`` is false. With
    ``whole_characters``, a character is removed if any of its bytes is, so that ``kept`` is valid text. ``shard_size``
    limits the bytes per suffix array and never affects the result.

    Null texts are treated as empty, and very long texts are searched in full across multiple shards. Rows with a null
    or duplicate ``doc_id`` are treated as ordinary documents, so duplicate rows match each other. Empty input yields
    empty output. Other columns are preserved, or overwritten if they share a name with a new column.
    """
    searches = [_SearchConfig(_BYTES, ByteSymbols, min_bytes, shard_size)]
    if min_words is not None:
        searches.append(
            _SearchConfig(_WORDS, WordSymbols, min_words, -(-shard_size // _WORD_BYTES))
        )
    data = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("source"),
        data.alias("data"),
        F.lit(None).cast("int").alias("kind"),
    )

    join_key, *span_cols = (temp_column_name() for _ in range(3))
    span_aggs = [
        F.collect_set(F.when(F.col("kind") == kind, F.struct("start", "stop")))
        for kind in (_BYTES, _WORDS)
    ]
    spans = (
        _find_repeated_spans(texts, searches)
        .groupBy("source")
        .agg(*span_aggs)
        .toDF(join_key, *span_cols)
    )
    docs_with_spans = skew_join(
        docs.withColumn(join_key, document_key()), spans, [join_key], "left"
    )
    cut_fn = partial(
        _cut_spans, cut_passages=cut_passages, whole_characters=whole_characters
    )
    return with_derived_columns(
        docs_with_spans,
        cut_fn,
        f"removed {_RUNS_SCHEMA}, passages {_RUNS_SCHEMA}, kept binary",
        data,
        *span_cols,
    ).drop(join_key, *span_cols)


def strip_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove repeats from ``text``, preserving all rows and columns. Texts may become empty; nulls stay null."""
    temp_col = temp_column_name()
    nested_docs = docs.select(F.struct("*").alias(temp_col), "doc_id", "text")
    annotated_docs = annotate_repeats(
        nested_docs, min_bytes, min_words, whole_characters=True
    )
    deduped_text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return (
        annotated_docs.select(f"{temp_col}.*", deduped_text.alias(temp_col))
        .withColumn("text", F.col(temp_col))
        .drop(temp_col)
    )


def find_repeated_windows(
    segments: Ragged, shard_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted start positions of windows repeated within a shard. ``shard_offsets`` indexes ``segments``."""
    symbols = segments.values
    suffix_array = build_suffix_arrays(Ragged(symbols, segments.offsets[shard_offsets]))
    suffix_array = suffix_array[(segments.room() >= window)[suffix_array]]
    windows = np.ndarray(
        len(symbols) - window + 1,
        f"S{window * symbols.itemsize}",
        symbols,
        strides=symbols.strides,
    )
    is_repeated = np.zeros(len(windows), bool)
    batch_size = _COMPARE_BATCH_SYMBOLS // window
    for batch_start in range(0, len(suffix_array), batch_size):
        starts = suffix_array[batch_start : batch_start + batch_size + 1]
        batch_windows = windows[starts]
        match_idx = np.flatnonzero(batch_windows[1:] == batch_windows[:-1])
        is_repeated[starts[match_idx]] = is_repeated[starts[match_idx + 1]] = True
    return np.flatnonzero(is_repeated)


def _find_repeated_spans(
    texts: DataFrame, searches: Sequence[_SearchConfig], level: int = 0
) -> DataFrame:
    """Return ``source``, ``kind``, ``start`` and ``stop`` of the symbol spans that cover repeated windows.

    Spans may overlap. Texts with a null ``kind`` are included in every search.
    """
    segments = _find_candidate_segments(texts, searches, level)
    distinct_segments = segments.groupBy("anchor", "digest", "length", "periodic").agg(
        F.count("*").alias("copies"), F.min(F.struct("source", "start")).alias("place")
    )
    distinct_segments = materialize_to_storage(distinct_segments, "distinct-segments")
    members = materialize_to_storage(
        _build_shard_members(distinct_segments, texts, searches), "shards"
    )

    is_oversized = F.greatest(
        F.lit(False), *(search.too_large(level) for search in searches)
    )
    duplicate_spans = distinct_segments.where("copies > 1").select(
        "digest", F.lit(0).alias("first"), F.col("length").alias("end")
    )
    spans = duplicate_spans.union(
        _search_shards(members.where(~is_oversized), searches)
    )
    oversized_shard_texts = members.where(is_oversized).selectExpr(
        "digest AS source", "data", f"{_KIND_EXPR} AS kind"
    )
    if not oversized_shard_texts.isEmpty():
        spans = spans.union(
            _find_repeated_spans(oversized_shard_texts, searches, level + 1).drop(
                "kind"
            )
        )
    source_spans = skew_join(
        segments.selectExpr("digest", "source", f"{_KIND_EXPR} AS kind", "start"),
        _merge_overlapping_spans(spans),
        ["digest"],
    )
    return materialize_to_storage(
        source_spans.selectExpr(
            "source", "kind", "start + first AS start", "start + end AS stop"
        ),
        "spans",
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each segment's overlapping spans, so that its copies join to one row per run instead of one per match."""
    preceding_rows = (
        Window.partitionBy("digest")
        .orderBy("first", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        F.col("first") > F.max("end").over(preceding_rows), F.lit(False)
    )
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(preceding_rows) + F.expr("INT(opens)")
    )
    return (
        runs.groupBy("digest", "run")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_segments(
    texts: DataFrame, searches: Sequence[_SearchConfig], level: int
) -> DataFrame:
    """Return the positions and hashes of all segments whose anchor occurs more than once."""

    def hash_segments(batch: pa.RecordBatch, search: _SearchConfig) -> Columns:
        symbols = search.symbols(Ragged.of_bytes(batch["data"]))
        anchor_size = symbols.anchor_sizes(search.window)[level]
        row, start, length, anchor, periodic = split_into_segments(
            symbols.hashes(), search.window, anchor_size
        )
        data, (byte_starts, byte_ends) = symbols.spelt(start, start + length)
        raw_bytes, kind = data.tobytes(), search.kind
        digests = [
            xxh3_128_digest(raw_bytes[begin:end], kind)
            for begin, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        return [
            batch["source"].take(row),
            start - symbols.offsets[row],
            length,
            anchor & ~1 | kind,
            digests,
            periodic,
        ]

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches):
            for search in searches:
                if len(
                    search_batch := batch.filter(
                        batch["kind"].fill_null(search.kind).to_numpy() == search.kind
                    )
                ):
                    yield hash_segments(search_batch, search)

    schema = "source binary, start int, length int, anchor long, digest binary, periodic boolean"
    segments = materialize_to_storage(
        map_partitions(texts, hash_partition, schema), "segments"
    )
    anchor_counts = segments.groupBy("anchor").agg(
        (F.count("*") + F.count_if("periodic")).alias("places")
    )
    return materialize_to_storage(
        skew_join(segments, anchor_counts.where("places > 1"), ["anchor"], "left_semi"),
        "rival-segments",
    )


def _build_shard_members(
    distinct_segments: DataFrame, texts: DataFrame, searches: Sequence[_SearchConfig]
) -> DataFrame:
    """Fetch the text of the distinct segments in every shard that has a window not yet known to be repeated."""

    def fetch_segment_text(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches):
            request_batch = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            for search, search_batch in _split_by_kind(
                request_batch.append_column(
                    "row", batch["wanted"].value_parent_indices()
                ),
                searches,
            ):
                symbols, (start, length, *metadata_cols, row) = (
                    search.symbols(Ragged.of_bytes(batch["data"])),
                    search_batch.columns,
                )
                start = symbols.offsets[row.to_numpy()] + start.to_numpy()
                data, (byte_starts, byte_ends) = symbols.spelt(
                    start, start + length.to_numpy()
                )
                yield [
                    *metadata_cols,
                    Ragged(
                        data[concat_ranges(byte_starts, byte_ends - byte_starts)],
                        lengths_to_offsets(byte_ends - byte_starts),
                    ).to_binary(),
                ]

    is_unresolved = (F.count("*") + F.count_if("periodic") > 1) & (F.min("copies") == 1)
    shards = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("shard_size"), is_unresolved.alias("undecided")
    )
    requests_agg = F.collect_list(
        F.struct("place.start", "length", "shard_size", "anchor", "digest")
    ).alias("wanted")
    requests = (
        skew_join(distinct_segments, shards.where("undecided"), ["anchor"])
        .groupBy("place.source")
        .agg(requests_agg)
    )
    schema = "shard_size long, anchor long, digest binary, data binary"
    return map_partitions(
        skew_join(texts, requests, ["source"]), fetch_segment_text, schema
    )


def _search_shards(members: DataFrame, searches: Sequence[_SearchConfig]) -> DataFrame:
    """Return ``digest``, ``first`` and ``end`` for every run of repeated windows in the segments."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for search, batch in (
            pair
            for batch in rebatch_by_key(batches, "anchor")
            for pair in _split_by_kind(batch, searches)
        ):
            data = Ragged.of_bytes(batch["data"])
            shard_offsets = run_offsets(batch["anchor"].to_numpy())
            for shard_slice in iter_batch_slices(
                np.diff(data.offsets[shard_offsets]) + 1, MAX_SYMBOLS - 1
            ):
                row_offsets = shard_offsets[shard_slice.start : shard_slice.stop + 1]
                segments = search.symbols(
                    data[row_offsets[0] : row_offsets[-1]]
                ).numbers()
                starts = find_repeated_windows(
                    segments, row_offsets - row_offsets[0], search.window
                )
                row = segments.offsets.searchsorted(starts, "right") - 1
                run_bounds = run_offsets(starts - np.arange(len(starts)) + row)
                row = row[run_bounds[:-1]]
                first_start = starts[run_bounds[:-1]]
                last_start = starts[run_bounds[1:] - 1]
                segment_offset = segments.offsets[row]
                yield [
                    batch["digest"].take(row_offsets[0] + row),
                    first_start - segment_offset,
                    last_start + search.window - segment_offset,
                ]

    # Suffix arrays are built for many shards at once, which is fastest when a task's shards are similar in size.
    sort_cols = ["kind", "shard_size", "anchor"]
    members = members.withColumn("kind", F.expr(_KIND_EXPR))
    shards = members.repartitionByRange(
        get_parallelism(members.sparkSession), *sort_cols
    ).dropDuplicates([*sort_cols, "digest"])
    return map_partitions(
        shards.sortWithinPartitions(*sort_cols),
        search_partition,
        "digest binary, first int, end int",
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["data"])
    )


def _split_by_kind(
    segments: pa.RecordBatch, searches: Sequence[_SearchConfig]
) -> Iterator[tuple[_SearchConfig, pa.RecordBatch]]:
    """Pair each search with the segments of its kind, skipping searches that have none."""
    kinds = segments["anchor"].to_numpy() & 1
    return (
        (search, segments.filter(kinds == search.kind))
        for search in searches
        if search.kind in kinds
    )


def _cut_spans(
    data: pa.Array,
    spans: pa.Array,
    words: pa.Array,
    cut_passages: bool,
    whole_characters: bool,
) -> Columns:
    """Merge each text's spans into maximal runs and remove them from the text."""
    texts = Ragged.of_bytes(data)
    repeats = _to_byte_spans(spans, ByteSymbols, texts)
    passages = _to_byte_spans(words, WordSymbols, texts)
    row, start, stop = np.hstack([repeats, passages]) if cut_passages else repeats
    if whole_characters:
        is_continuation_byte = np.append(~is_char_start(texts.values), False)
        for _ in range(3):
            start = start - is_continuation_byte[start]
            stop = stop + is_continuation_byte[stop]
    row, start, stop = removed = _merge_into_runs(row, start, stop)

    interval_lengths = np.diff(
        np.stack([start, stop], axis=1).ravel(), prepend=0, append=len(texts.values)
    )
    keep_mask = (np.arange(len(interval_lengths)) % 2 == 0).repeat(interval_lengths)
    cumulative_removed = lengths_to_offsets(stop - start)[
        row.searchsorted(np.arange(len(texts) + 1))
    ]
    deduped_texts = Ragged(texts.values[keep_mask], texts.offsets - cumulative_removed)
    return [
        _listed(removed, texts),
        _listed(_merge_into_runs(*passages), texts),
        deduped_texts.to_binary(),
    ]


def _to_byte_spans(
    spans: pa.Array, symbols_cls: type[ByteSymbols], texts: Ragged
) -> np.ndarray:
    """Return a (3, n) array of each span's text index and its start and stop byte offsets within the batch."""
    row = np.arange(len(texts)).repeat(spans.value_lengths().fill_null(0).to_numpy())
    if not len(row):
        return np.empty((3, 0), np.int64)
    symbols = symbols_cls(texts)
    start, stop = (
        symbols.offsets[row] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return np.stack([row, *symbols.placed(start, stop)])


def _merge_into_runs(*spans: np.ndarray) -> np.ndarray:
    row, start, stop = np.sort(spans, axis=1)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > stop[:-1]) | (row[1:] != row[:-1])
    return np.stack(
        [row[is_boundary[:-1]], start[is_boundary[:-1]], stop[is_boundary[1:]]]
    )


def _listed(runs: np.ndarray, texts: Ragged) -> pa.Array:
    bounds = pa.StructArray.from_arrays(
        list(runs[1:] - texts.offsets[runs[0]]), ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        pa.array(runs[0].searchsorted(np.arange(len(texts) + 1)), pa.int32()), bounds
    )
