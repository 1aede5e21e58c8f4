"""Check the item subset-sum searches against brute-force enumeration."""

from collections import Counter, defaultdict
from itertools import combinations, product
from math import comb
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from chargetrace.errors import InputError
from chargetrace.operators import kernels
from chargetrace.operators.combinations import find_combinations
from chargetrace.operators.pools import recent_items
from chargetrace.operators.sum_joins import sum_join
from chargetrace.plans import combinations as queries
from chargetrace.rules import MAX_POOL_SIZE, Rules
from chargetrace.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    line,
    make_shipment,
    sql_rows,
    write_tables,
)


def test_assigns_disjoint_combinations_to_oldest_charge_first(spark, awkward):
    candidates = defaultdict(list)
    for row in sql_rows(awkward, "charge_sets"):
        candidates[row["txn_id"]].append(row["ids"])
    used_ids, expected = set(), []
    for row in sorted(
        sql_rows(awkward, "recent_charges"),
        key=lambda row: (row["txn_date"], row["txn_id"]),
    ):
        available = [
            ids for ids in candidates[row["txn_id"]] if used_ids.isdisjoint(ids)
        ]
        assigned_ids = min(available, key=lambda ids: (len(ids), ids), default=[])
        used_ids.update(assigned_ids)
        outcome = (
            "assigned"
            if assigned_ids
            else "blocked" if candidates[row["txn_id"]] else "unexplained"
        )
        line_ids = ",".join(map(str, assigned_ids)) or None
        expected.append(
            (
                row["owner_id"],
                row["txn_id"],
                row["amount"],
                outcome,
                line_ids,
                len(assigned_ids),
            )
        )
    assert {row[3] for row in expected} == {"assigned", "blocked", "unexplained"}
    assert_same_rows(queries.disjoint_combinations(spark, awkward), expected)


def test_blocks_equal_charges_once_all_lines_are_assigned(spark, tmp_path):
    lines = [line(line_id, "A", june(1), -1000) for line_id in range(30)]
    charges = [make_charge(f"t{n:02d}", june(2), -1000) for n in range(45)]
    result = queries.disjoint_combinations(
        spark, write_tables(tmp_path, item_report=lines, ledger_txns=charges)
    )
    expected = [
        (f"t{n:02d}", "assigned", str(n)) if n < 30 else (f"t{n:02d}", "blocked", None)
        for n in range(45)
    ]
    assert_same_rows(result.select("txn_id", "outcome", "line_ids"), expected)


def test_counts_subsets_of_any_size(spark, awkward):
    subset_counts = defaultdict(lambda: Counter({(0, 0): 1}))
    for row in sql_rows(awkward, "recent_items"):
        if row["item_total"] is not None:
            counts = subset_counts[row["owner_id"]]
            counts.update(
                {
                    (total + row["item_total"], size + 1): n
                    for (total, size), n in counts.items()
                }
            )
    expected = []
    for row in sql_rows(awkward, "recent_charges"):
        counts_by_size = {
            size: n
            for size in range(1, 31)
            if (n := subset_counts[row["owner_id"]][row["amount"], size])
        }
        min_size = min(counts_by_size, default=None)
        expected.append(
            (
                row["owner_id"],
                row["txn_id"],
                row["amount"],
                min_size,
                sum(counts_by_size.values()),
            )
        )
    assert_same_rows(queries.fewest_items_for_charge(spark, awkward), expected)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(-5, 3), max_size=9),
    st.lists(st.integers(-12, 4), min_size=1, max_size=3),
)
def test_meet_in_the_middle_matches_brute_force(prices, amounts):
    for amount, *actual in zip(
        amounts,
        *kernels.count_subsets(np.array(prices, dtype=np.int64), np.array(amounts)),
    ):
        sizes = [
            size
            for size in range(1, 10)
            for subset in combinations(prices, size)
            if sum(subset) == amount
        ]
        assert actual == [len(sizes), min(sizes, default=0)]


def test_fewest_items_rejects_oversized_pool_before_job_starts(spark, awkward):
    with pytest.raises(InputError, match="pool_size of up to 44"):
        queries.fewest_items_for_charge(spark, awkward, Rules(pool_size=45))


def test_sum_join_handles_dense_and_sparse_tiles(spark):
    rng = Random(1)
    values = [
        sorted({*rng.sample(range(-90_000, 40_000, 250), 200), -(10**12), 10**12, 0})
        for _ in range(3)
    ]
    dfs = [
        spark.createDataFrame([(1, value) for value in side], "key int, number long")
        for side in values
    ]
    join_inputs = [
        df.withColumnRenamed("number", name)
        for df, name in zip(dfs, ("total", "part", "rest"))
    ]
    expected = [
        (1, part + rest, part, rest)
        for part, rest in product(*values[1:])
        if part + rest in values[0]
    ]
    assert_same_rows(sum_join(*join_inputs, ["key"]), expected)
    assert_same_rows(
        sum_join(*join_inputs, ["key"], greater_part=True),
        [row for row in expected if row[2] >= row[3]],
    )


@pytest.mark.usefixtures("either_search")
def test_shipment_contents_with_zero_negative_and_duplicate_prices(spark, tmp_path):
    rng = Random(2)
    prices = [
        0,
        0,
        4990,
        70_000,
        -900_000,
        *(-10 * rng.randint(1, 6000) for _ in range(45)),
    ]
    prices += [prices[-1], prices[-2], prices[-2]]
    subsets = defaultdict(list)
    for ids in (
        ids for size in (1, 2, 3) for ids in combinations(range(len(prices)), size)
    ):
        subsets[sum(prices[i] for i in ids)].append(",".join(map(str, ids)))
    totals = [
        0,
        -1,
        2 * prices[-3],
        3 * prices[-1],
        *rng.sample([x for x in sorted(subsets) if x > -150_000], 400),
    ]
    lines = [line(line_id, "A", june(1), price) for line_id, price in enumerate(prices)]
    shipments = [
        make_shipment(shipment_id, "A", june(1), total)
        for shipment_id, total in enumerate(totals)
    ]
    result = queries.shipment_contents(
        spark, write_tables(tmp_path, item_report=lines, order_report=shipments)
    )
    expected = [
        (
            total,
            len(subsets[total]),
            subsets[total][0] if len(subsets[total]) == 1 else None,
        )
        for total in totals
    ]
    assert_same_rows(
        result.select("goods_total", "combination_count", "line_ids"), expected
    )


def test_subsets_of_up_to_five_lines_with_zero_and_negative_prices(spark, tmp_path):
    prices = dict(enumerate([-3, 0, 2, -1, -1, -7, 0, 5, -2, -4, -3, 1], start=5))
    amounts = range(-22, 11)
    lines = [line(line_id, "A", june(1), price) for line_id, price in prices.items()]
    input_dir = write_tables(
        tmp_path,
        item_report=lines,
        ledger_txns=[make_charge(str(n), june(2), n) for n in amounts],
    )
    subsets_by_total_and_size = defaultdict(list)
    for size in range(1, 6):
        for ids in combinations(prices, size):
            subsets_by_total_and_size[
                sum(prices[line_id] for line_id in ids), size
            ].append(ids)
    expected = [
        (*key, len(subsets), ",".join(map(str, min(subsets))))
        for key, subsets in subsets_by_total_and_size.items()
    ]
    assert_same_rows(
        queries.explain_charges_five(spark, input_dir).drop("owner_id", "txn_id"),
        expected,
    )


def test_find_combinations_enforces_max_pool_size(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, item_report=[line(line_id, "A", june(1), -1) for line_id in range(70)]
    )
    lines = Tables(spark, input_dir).lines
    assert find_combinations(
        recent_items(lines, MAX_POOL_SIZE), -2
    ).count() == 2 * comb(MAX_POOL_SIZE, 2)
    with pytest.raises(SparkRuntimeException, match="A pool may have"):
        find_combinations(lines, -2).collect()


def test_counts_combinations_over_full_order_history(spark, awkward):
    prices_by_owner = defaultdict(list)
    for row in sql_rows(awkward, "lines"):
        prices_by_owner[row["owner_id"]] += (
            [] if row["item_total"] is None else [row["item_total"]]
        )
    expected = [
        (
            owner_id,
            len(prices),
            *(
                sum(sum(s) == -105990 for s in combinations(prices, size))
                for size in (1, 2, 3)
            ),
        )
        for owner_id, prices in prices_by_owner.items()
    ]
    assert_same_rows(queries.count_combinations(spark, awkward), expected)


@pytest.mark.usefixtures("either_search")
def test_counts_combinations_of_many_equal_prices_without_enumerating_pairs(
    spark, tmp_path
):
    lines = [line(line_id, "A", june(1), -35330) for line_id in range(20_000)]
    shipments = [
        make_shipment(size, "A", june(1), -35330 * size) for size in (1, 2, 3, 4)
    ]
    input_dir = write_tables(tmp_path, item_report=lines, order_report=shipments)
    assert queries.count_combinations(spark, input_dir).first().triples == comb(
        20_000, 3
    )
    counts = queries.shipment_contents(spark, input_dir).select(
        "shipment_id", "combination_count"
    )
    assert_same_rows(
        counts, [(size, comb(20_000, size)) for size in (1, 2, 3)] + [(4, 0)]
    )
