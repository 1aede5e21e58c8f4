"""Count token links across a corpus with an external merge sort, and score each document by how common its links are.

1. Tasks buffer pair-document records. A full buffer is *spilled*: partitioned by the low bits of the B id, sorted, and
   written to shared storage as compressed runs.
2. The runs of each radix partition are combined by a heap merge with bounded fan-in, in as many passes as needed.
3. The merged counts are sorted by B id first, so one scan finds the maximum for each B id. The runs are then scored
   against these totals, and their contributions are joined back to the documents of their spill.

Spark shuffles whole runs rather than individual records. Even a pair that occurs in every document takes only one
record in each run's counts, so the number of runs per task stays bounded regardless of token skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.llm.batches import (
    Columns,
    rebatch_by_size,
    map_partitions,
    materialize_to_storage,
)
from chargetrace.llm.pair_runs import (
    GlobalPairCounts,
    merge_pair_counts,
    pack,
    build_sorted_runs,
    unpack,
)
from chargetrace.llm.ragged import Ragged
from chargetrace.operators.skew import repartition_for_compute

SPILL_BYTES = 12 << 20
RADIX_BITS = 4
FAN_IN = 64
_MAX_RADIX_BITS = 16
_LINK_COLUMNS = ["pairs", "pair_links"]
_SCORE_COLUMNS = ["n_best", "count_sum"]
_MERGE_KEY = ["radix", "merge"]


def score_links(
    aligned_df: DataFrame,
    spill_bytes: int = SPILL_BYTES,
    radix_bits: int = RADIX_BITS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Replace the ``pairs`` and ``pair_links`` columns from ``align_documents`` with ``n_best`` and ``count_sum``.

    A pair's count is its number of links across all rows. ``count_sum`` sums these counts over a row's links, and
    ``n_best`` is the number of the row's links whose pair has the highest count for its B id. ``spill_bytes``,
    ``radix_bits`` and ``fan_in`` do not affect the result.

    All rows are counted, including duplicates and rows with a null id. Rows with no links or null arrays score zero,
    and empty input gives empty output. Other columns are written to intermediate storage, so drop large ones first.
    Existing ``n_best`` and ``count_sum`` columns are overwritten.
    """
    _validate_sizes(spill_bytes, radix_bits, fan_in)
    passthrough = F.struct(
        *(
            aligned_df[f"`{name}`"]
            for name in aligned_df.drop(*_LINK_COLUMNS, *_SCORE_COLUMNS).columns
        )
    )
    spilled_df = _materialize_spills(
        aligned_df.select(passthrough.alias("row"), *_LINK_COLUMNS),
        spill_bytes,
        radix_bits,
    )
    runs_df, num_groups = _assign_merge_groups(spilled_df, fan_in)
    totals_df = _merge_runs(runs_df, num_groups, fan_in).withColumn(
        "merge", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    # The totals have a null spill id, so they sort before the runs that are scored against them.
    sorted_df = repartition_for_compute(
        runs_df.unionByName(totals_df, allowMissingColumns=True), *_MERGE_KEY
    ).sortWithinPartitions(*_MERGE_KEY, "spill")
    contributions_df = map_partitions(
        sorted_df, _compute_contributions, "spill long, share binary"
    )
    contributions_df = contributions_df.groupBy("spill").agg(
        F.collect_list("share").alias("shares")
    )
    scores_df = materialize_to_storage(
        map_partitions(
            contributions_df,
            _sum_contributions,
            "spill long, place int, n_best long, count_sum long",
        ),
        "scores",
    )
    scored_rows_df = spilled_df.where("radix IS NULL").join(
        scores_df, ["spill", "place"], "left"
    )
    return scored_rows_df.select(
        "row.*", *(F.zeroifnull(name).alias(name) for name in _SCORE_COLUMNS)
    )


def count_pairs(
    aligned_df: DataFrame,
    spill_bytes: int = SPILL_BYTES,
    radix_bits: int = RADIX_BITS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Build the translation table between the vocabularies, with one row per linked ``a_id`` and ``b_id`` pair.

    ``links`` is the pair's count, ``share`` is its fraction of the B id's links, and ``is_best`` flags the B id's most
    frequent pairs, including ties. Input rows are counted as in ``score_links``. With no links, the result is empty.
    """
    _validate_sizes(spill_bytes, radix_bits, fan_in)
    spilled_df = _materialize_spills(
        aligned_df.select(F.lit(0).alias("row"), *_LINK_COLUMNS),
        spill_bytes,
        radix_bits,
    )

    def decode_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            GlobalPairCounts(packed_counts.as_py()).columns()
            for batch in batches
            for packed_counts in batch["tally"]
        )

    totals_df = _merge_runs(*_assign_merge_groups(spilled_df, fan_in), fan_in)
    return map_partitions(
        totals_df,
        decode_counts,
        "a_id int, b_id int, links long, share double, is_best boolean",
    )


def _validate_sizes(spill_bytes: int, radix_bits: int, fan_in: int) -> None:
    if spill_bytes < 1 or not 0 <= radix_bits <= _MAX_RADIX_BITS or fan_in < 2:
        raise InputError(
            f"spill_bytes must be positive, radix_bits from 0 to {_MAX_RADIX_BITS} and fan_in at least 2"
        )


def _materialize_spills(df: DataFrame, spill_bytes: int, radix_bits: int) -> DataFrame:
    """Materialize each ``row`` with its spill id and index in the spill, along with the sorted runs of links."""
    passthrough_ddl = df.select("row").schema.toNullable().toDDL()
    schema = f"spill long, place int, {passthrough_ddl}, radix int, tally binary, postings binary"
    spill_partition = partial(
        _spill_batches, spill_bytes=spill_bytes, radix_bits=radix_bits
    )
    return materialize_to_storage(
        map_partitions(df, spill_partition, schema), "link-runs"
    )


def _assign_merge_groups(spilled_df: DataFrame, fan_in: int) -> tuple[DataFrame, int]:
    """Assign each run to a first-pass ``merge`` group, and return the runs and the number of groups."""
    runs_df = spilled_df.where("radix IS NOT NULL").drop("place", "row")
    num_groups = -(-max(1, runs_df.select("spill").distinct().count()) // fan_in)
    return (
        runs_df.withColumn("merge", F.pmod(F.xxhash64("spill"), F.lit(num_groups))),
        num_groups,
    )


def _spill_batches(
    batches: Iterator[pa.RecordBatch], spill_bytes: int, radix_bits: int
) -> Iterator[Columns]:
    """Yield each buffer's documents with their row indices, followed by its sorted runs."""
    for buffer_index, buffer in enumerate(rebatch_by_size(batches, spill_bytes)):
        spill_id = TaskContext.get().partitionId() << 32 | buffer_index
        num_rows = len(buffer)
        yield [
            np.full(num_rows, spill_id),
            np.arange(num_rows),
            buffer["row"],
            *[pa.nulls(num_rows)] * 3,
        ]
        pairs, links = (Ragged.of_lists(buffer[name]) for name in _LINK_COLUMNS)
        if runs := list(build_sorted_runs(pairs, links.values, radix_bits)):
            yield [
                np.full(len(runs), spill_id),
                *[pa.nulls(len(runs))] * 2,
                *map(list, zip(*runs)),
            ]


def _merge_runs(runs_df: DataFrame, num_groups: int, fan_in: int) -> DataFrame:
    """Recursively merge runs from ``num_groups`` merge groups into one ``tally`` per ``radix``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["radix"],
                batch["merge"],
                [
                    merge_pair_counts(run_counts.as_py())
                    for run_counts in batch["tallies"]
                ],
            ]

    grouped_df = (
        repartition_for_compute(runs_df, *_MERGE_KEY)
        .groupBy(*_MERGE_KEY)
        .agg(F.collect_list("tally").alias("tallies"))
    )
    merged_df = map_partitions(
        grouped_df, merge_partition, "radix int, merge long, tally binary"
    )
    if num_groups == 1:
        return merged_df
    return _merge_runs(
        merged_df.withColumn("merge", F.expr(f"merge DIV {fan_in}")),
        -(-num_groups // fan_in),
        fan_in,
    )


def _compute_contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = None
    for batch in batches:
        spill_ids, contributions = [], []
        for spill_id, packed_counts, postings in zip(
            *(batch[name].to_pylist() for name in ("spill", "tally", "postings"))
        ):
            if spill_id is None:
                totals = GlobalPairCounts(packed_counts)
            else:
                spill_ids.append(spill_id)
                contributions.append(
                    pack(totals.contributions(packed_counts, postings), "<i8")
                )
        yield [spill_ids, contributions]


def _sum_contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for spill_id, frames in zip(
            batch["spill"].to_pylist(), batch["shares"].to_pylist()
        ):
            contributions = [unpack(frame, "<i8").reshape(2, -1) for frame in frames]
            num_rows = max(scores.shape[1] for scores in contributions)
            sums = sum(
                np.pad(scores, [(0, 0), (0, num_rows - scores.shape[1])])
                for scores in contributions
            )
            yield [np.full(num_rows, spill_id), np.arange(num_rows), *sums]
