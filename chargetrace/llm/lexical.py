"""Exact top-k lexical search with integer BM25 scores.

A score is the inner product of a query's term weights and a document's *impacts*, so the search can use
``norm_buckets``. Queries are split into size-bounded blocks. For each block, the corpus is scanned once and reduced
map-side to counts of the block's terms. Neither texts nor postings are shuffled: each task sends only one count per
term and ``k`` rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    Columns,
    rebatch_by_size,
    map_partitions,
    map_text_slices,
    materialize_to_storage,
    text_or_empty,
)
from chargetrace.llm.norm_buckets import TopKScores, SparseVectors, iter_norm_buckets
from chargetrace.llm.ragged import Ragged, run_offsets
from chargetrace.llm.words import Words
from chargetrace.operators.skew import top_per_group

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20
_QUERY_ROW_BYTES = 64
_QUERIES_PER_BATCH = 256
# Terms are runs of ASCII letters, digits and non-ASCII bytes.
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 with ``k1`` in tenths and ``b`` in hundredths. Every division rounds down."""

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise InputError("k1 must not be negative, and b must be from 0 to 100")

    @staticmethod
    def weight(doc_freq: int, num_docs: int) -> int:
        """Return the IDF weight, in thousandths, of a term that occurs in ``doc_freq`` of ``num_docs`` documents."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def impacts(
        self,
        term_counts: Ragged,
        doc_lengths: np.ndarray,
        num_docs: int,
        total_terms: int,
    ) -> np.ndarray:
        """Return the saturated, length-normalised term frequency for each term count, in millionths."""
        # The product can exceed 64 bits in a large corpus, although the quotient cannot.
        length_norms = (
            100
            - self.b
            + (doc_lengths.astype(object) * (self.b * num_docs) // total_terms).astype(
                np.int64
            )
        )
        term_freqs = term_counts.values.astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1 * length_norms.repeat(term_counts.lengths))
        )


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scorer: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per item ``text``.

    Only positive scores are returned, and ties are broken by ``doc_id``. Texts are never truncated, ASCII letters are
    lowercased, and every occurrence of a repeated query term counts. A null or empty text has no terms: such an item
    has no results, and such a document is excluded from the corpus statistics. Either input may be empty; other columns
    are ignored.

    ``docs`` is not deduplicated. A document with a null id counts towards the statistics but is never returned. Items
    are deduplicated; different texts with the same id, which may be null, are ranked separately.

    ``block_bytes`` limits the size of each broadcast block of items, excluding its longest item. ``shard_bytes`` limits
    the size of the term counts that a task sorts by norm at a time. Neither affects the result.
    """
    if min(k, block_bytes, shard_bytes) < 1:
        raise InputError("k and the sizes of blocks and shards must be at least 1")
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    ranked_dfs = [
        _search_block(block, texts_df, k, scorer, shard_bytes)
        for block in _blocks(items, block_bytes)
    ]
    return reduce(DataFrame.union, ranked_dfs)


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize each text into terms, lowercasing ASCII letters."""
    text_bytes = Ragged.of_bytes(pc.ascii_lower(texts))
    return Words.of(text_bytes, _IS_TERM_BYTE.take(text_bytes.values))


def count_terms(terms: Words, vocabulary: pa.Array) -> SparseVectors:
    """Return a term frequency vector per text, indexed by position in ``vocabulary``. Other terms are ignored."""
    term_ids = (
        pc.index_in(terms.spellings.to_binary(), vocabulary).fill_null(-1).to_numpy()
    )
    keys = np.sort((terms.starts.row_numbers() << 32 | term_ids)[term_ids >= 0])
    offsets = run_offsets(keys)
    rows, term_ids = np.divmod(keys[offsets[:-1]], 1 << 32)
    return SparseVectors(
        Ragged(term_ids, rows.searchsorted(np.arange(len(terms.starts) + 1))),
        np.diff(offsets),
    )


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into blocks, raising the block count until each is small enough to collect."""
    queries_df = materialize_to_storage(
        items.select(F.col("item_id").cast("long"), text_or_empty())
        .toDF("item_id", "text")
        .distinct(),
        "items",
    )
    row_bytes, num_blocks = F.octet_length("text") + _QUERY_ROW_BYTES, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        (largest_bytes,) = (
            queries_df.groupBy(block_id)
            .agg((F.sum(row_bytes) - F.max(row_bytes)).alias("size"))
            .agg(F.max("size"))
            .first()
        )
        if (largest_bytes or 0) <= block_bytes:
            return (
                queries_df.where(block_id == i).toArrow() for i in range(num_blocks)
            )
        num_blocks *= -(-largest_bytes // block_bytes)


def _search_block(
    block: pa.Table, texts_df: DataFrame, k: int, scorer: Bm25, shard_bytes: int
) -> DataFrame:
    sc = texts_df.sparkSession.sparkContext
    query_terms = extract_terms(block["text"].combine_chunks())
    vocabulary = query_terms.vocabulary.to_binary()
    term_counts_df = _count_document_terms(texts_df, vocabulary)
    num_docs, total_terms = term_counts_df.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    weights = np.zeros(len(vocabulary), np.int64)
    doc_freqs = (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights[doc_freqs["term"].to_numpy()] = [
        scorer.weight(count, num_docs) for count in doc_freqs["count"].to_pylist()
    ]
    query_freqs = count_terms(query_terms, vocabulary)
    queries = SparseVectors(
        query_freqs.coordinates,
        query_freqs.values * weights[query_freqs.coordinates.values],
    )
    broadcast_queries = sc.broadcast((queries, block["item_id"].combine_chunks()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        queries, item_ids = broadcast_queries.value
        query_batches = np.split(
            np.arange(len(queries)),
            range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH),
        )
        collectors = [
            TopKScores(queries.take(query_batch), k) for query_batch in query_batches
        ]
        for shard in rebatch_by_size(batches, shard_bytes):
            impacts = scorer.impacts(
                Ragged.of_lists(shard["counts"]),
                shard["length"].to_numpy(),
                num_docs,
                total_terms,
            )
            vectors, active = (
                SparseVectors(Ragged.of_lists(shard["terms"]), impacts),
                collectors,
            )
            for bucket in iter_norm_buckets(vectors, shard["doc_id"].to_numpy()):
                if not (
                    active := [
                        collector for collector in active if collector.visit(bucket)
                    ]
                ):
                    break
        for query_batch, top_k in zip(query_batches, collectors):
            yield [
                query_batch[top_k.queries],
                item_ids.take(query_batch[top_k.queries]),
                top_k.ids,
                top_k.scores,
            ]

    candidates_df = term_counts_df.where("doc_id IS NOT NULL AND size(terms) > 0")
    hits_df = map_partitions(
        candidates_df,
        search_partition,
        "query int, item_id long, doc_id long, score long",
    )
    top_k_df = top_per_group(hits_df, ["query"], [F.desc("score"), "doc_id"], k, "rank")
    ranked_df = materialize_to_storage(
        top_k_df.select("item_id", "rank", "doc_id", "score"), "ranks"
    )
    broadcast_queries.destroy()
    return ranked_df


def _count_document_terms(texts_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` in terms, the vocabulary ``terms`` it contains, and their ``counts``."""
    broadcast_vocabulary = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_terms(batch: pa.RecordBatch) -> Columns:
        terms = extract_terms(batch["text"])
        term_freqs = count_terms(terms, broadcast_vocabulary.value)
        counts = Ragged(term_freqs.values, term_freqs.coordinates.offsets)
        return [
            batch["doc_id"],
            terms.starts.lengths,
            term_freqs.coordinates.to_lists(),
            counts.to_lists(),
        ]

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    term_counts_df = materialize_to_storage(
        map_text_slices(texts_df, "text", count_batch_terms, schema), "term-counts"
    )
    broadcast_vocabulary.destroy()
    return term_counts_df
