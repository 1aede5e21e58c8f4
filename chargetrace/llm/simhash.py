"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first. The 64 bits are then split into more blocks than the Hamming radius, so two
fingerprints within that radius match exactly on some blocks and share the bucket keyed by them. Skewed buckets are
split on additional bits in the same way. Buckets are compared in bit-sliced tiles of bounded size, and each task emits
only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    Columns,
    document_key,
    map_partitions,
    materialize_to_storage,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from chargetrace.llm.bit_slices import find_hamming_pairs
from chargetrace.llm.forest import UnionFind
from chargetrace.llm.ragged import Ragged, concat_ranges
from chargetrace.llm.words import Words
from chargetrace.operators.components import label_components
from chargetrace.operators.skew import skew_join, repartition_for_compute

SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 2048
_SEED = 42
_MAX_RADIUS = 16
_MAX_KEY_PARTS = 4
# A bucket counts as skewed if tiling would replicate each member more than this many times.
_SKEWED_BUCKET_SLICES = 16
_BUCKET_KEYS = ["mask", "key"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's signed fingerprint from the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Duplicate shingles count
    each time. A text with fewer words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = Words.of(Ragged.of_bytes(pc.ascii_lower(texts)))
    joined_words = np.insert(
        words.spellings.values, words.spellings.offsets[1:], ord(" ")
    ).tobytes()
    word_starts = words.spellings.offsets + np.arange(len(words.spellings) + 1)
    n_words = words.starts.lengths
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first_word = concat_ranges(words.starts.offsets[:-1], n_shingles)
    starts = word_starts[first_word]
    stops = (
        word_starts[first_word + np.minimum(n_words, shingle_words).repeat(n_shingles)]
        - 1
    )
    shingles = (
        joined_words[start:stop] for start, stop in zip(starts.data, stops.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word)
    )

    bin_offsets = 256 * np.arange(len(texts)).repeat(n_shingles)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Two fingerprints are linked if their Hamming distance is at most ``radius``. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Long texts are not truncated, and duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Empty input gives empty output, and other
    columns are ignored. ``tile_size`` limits the work per comparison and does not affect the result.
    """
    fingerprints = materialize_to_storage(
        _with_fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints"
    )
    return skew_join(
        fingerprints,
        _assign_component_ids(fingerprints, "doc_id", radius, tile_size),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, choosing the lowest ``doc_id`` (nulls last)."""
    key_col = temp_column_name()
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key")
    )
    fingerprints = materialize_to_storage(
        _with_fingerprints(docs.select(rank.alias("rank"), "text"), shingle_words),
        "fingerprints",
    )
    canonical_keys = _assign_component_ids(
        fingerprints, "rank", radius, TILE_SIZE
    ).select(F.col("component_id.key").alias(key_col))
    canonical_docs = docs.withColumn(key_col, document_key()).join(
        canonical_keys.distinct(), key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def build_fingerprint_edges(
    nodes: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges ``a``, ``b`` over distinct fingerprints, with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius <= _MAX_RADIUS or tile_size < 1:
        raise InputError(
            f"radius must be from 0 to {_MAX_RADIUS} and tile_size at least 1"
        )
    members = nodes.select(
        "fingerprint",
        _explode_masks(build_key_masks(nodes.count(), radius, tile_size)).alias("mask"),
    )
    members = assign_buckets(members, radius, _SKEWED_BUCKET_SLICES * tile_size)
    # Split buckets larger than a tile into slices; each pair of slices forms one tile.
    members = members.withColumn(
        "slices", F.ceil(F.col("count") / tile_size)
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    tile_keys = [*_BUCKET_KEYS, "low", "high"]
    members = members.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    side_aggs = [
        F.expr(f"collect_list(fingerprint) FILTER (WHERE own = {side}) AS {side}s")
        for side in ("low", "high")
    ]
    tiles = (
        repartition_for_compute(members, *tile_keys)
        .groupBy(*tile_keys)
        .agg(*side_aggs)
        .select("mask", "lows", "highs")
    )
    return map_partitions(
        tiles, partial(_find_tile_edges, radius=radius), "a long, b long"
    )


def assign_buckets(
    members: DataFrame, radius: int, skew_threshold: int, level: int = 0
) -> DataFrame:
    """Add the bucket ``key`` and ``count`` to rows of ``fingerprint`` and ``mask``, dropping singleton buckets.

    A skewed bucket is split recursively as long as each split at least halves its comparisons. Any two of its members
    within ``radius`` still share a bucket afterwards.
    """
    members = members.selectExpr("fingerprint", "mask", "fingerprint & mask AS key")
    buckets = materialize_to_storage(
        members.groupBy(*_BUCKET_KEYS).count().where("count > 1"), "buckets"
    )
    skewed_buckets = buckets.where(F.col("count") > skew_threshold)
    if skewed_buckets.isEmpty():
        return skew_join(members, buckets, _BUCKET_KEYS)

    striped_members = skew_join(members, skewed_buckets, _BUCKET_KEYS).withColumn(
        "stripe", _explode_masks(build_stripe_masks(radius, level))
    )
    sub_bucket_sizes = striped_members.groupBy(
        *_BUCKET_KEYS, "count", "stripe", F.expr("fingerprint & stripe")
    ).agg(F.count("*").alias("size"))
    split_costs = sub_bucket_sizes.groupBy(*_BUCKET_KEYS, "count").agg(
        F.sum(F.pow("size", 2)).alias("comparisons")
    )
    split_buckets = materialize_to_storage(
        split_costs.where("2 * comparisons <= pow(count, 2)").select(*_BUCKET_KEYS),
        "split-buckets",
    )
    unsplit_members = skew_join(
        members, buckets.join(split_buckets, _BUCKET_KEYS, "left_anti"), _BUCKET_KEYS
    )
    split_members = skew_join(
        striped_members, split_buckets, _BUCKET_KEYS, "left_semi"
    ).selectExpr("fingerprint", "mask | stripe AS mask")
    return unsplit_members.union(
        assign_buckets(
            materialize_to_storage(split_members, "finer-members"),
            radius,
            skew_threshold,
            level + 1,
        )
    )


def build_key_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``radius`` match under at least one.

    Uses the fewest masks that keep buckets within ``tile_size``, assuming uniformly distributed fingerprints.
    """
    key_parts = 1
    while (
        key_parts < _MAX_KEY_PARTS
        and n_fingerprints >> key_parts * (64 // (radius + key_parts)) > tile_size
    ):
        key_parts += 1
    n_parts = radius + key_parts
    part_masks = [
        (1 << 64 * (part + 1) // n_parts) - (1 << 64 * part // n_parts)
        for part in range(n_parts)
    ]
    return _to_signed([sum(subset) for subset in combinations(part_masks, key_parts)])


def build_stripe_masks(radius: int, level: int) -> list[int]:
    """Partition the 64 bits into ``radius + 1`` signed masks, interleaved differently from the previous level."""
    n_stripes = radius + 1
    bit_to_stripe = [
        (bit + level * (bit // n_stripes)) % n_stripes for bit in range(64)
    ]
    return _to_signed(
        [
            sum(1 << bit for bit in range(64) if bit_to_stripe[bit] == stripe)
            for stripe in range(n_stripes)
        ]
    )


def _to_signed(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _explode_masks(masks: list[int]) -> Column:
    return F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))


def _with_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise InputError("shingle_words must be at least 1")
    fingerprinted = with_derived_columns(
        texts,
        lambda batch: [compute_fingerprints(batch, shingle_words)],
        "fingerprint long",
        text_or_empty(),
    )
    return fingerprinted.drop("text")


def _assign_component_ids(
    fingerprints: DataFrame, id_col: str, radius: int, tile_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``component_id``, the minimum of ``id_col`` in its connected component."""
    nodes = materialize_to_storage(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("own")),
        "distinct-fingerprints",
    )
    edges = materialize_to_storage(
        build_fingerprint_edges(nodes, radius, tile_size), "links"
    )
    linked_nodes = edges.select(
        F.explode(F.array("a", "b")).alias("fingerprint")
    ).distinct()
    components = materialize_to_storage(
        label_components(linked_nodes, "fingerprint", edges).join(nodes, "fingerprint"),
        "components",
    )
    min_ids = components.groupBy("component").agg(F.min("own").alias("least"))
    component_ids = skew_join(components, min_ids, ["component"]).select(
        "fingerprint", "least"
    )
    return nodes.join(component_ids, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(least, own) AS component_id"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    for batch in batches:
        masks, lows, highs = (
            batch["mask"].to_numpy(),
            Ragged.of_lists(batch["lows"]),
            Ragged.of_lists(batch["highs"]),
        )
        nodes = np.union1d(lows.values, highs.values)
        forest = UnionFind(len(nodes))
        for mask in np.unique(masks).tolist():
            probes, candidates = (
                side.take(np.flatnonzero(masks == mask)) for side in (lows, highs)
            )
            probe_nodes = nodes.searchsorted(probes.values)
            candidate_nodes = nodes.searchsorted(candidates.values)
            for left, right in find_hamming_pairs(
                probes,
                candidates,
                radius,
                [bit for bit in range(64) if not mask >> bit & 1],
            ):
                forest.unite(probe_nodes[left], candidate_nodes[right])
        yield [nodes[endpoints] for endpoints in forest.edges()]
