"""Tests for jointly matching all of an owner's charges to order lines."""

import re
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from chargetrace.operators import joint
from chargetrace.operators.kernels import deal_parts, share_stock
from chargetrace.operators.skew import GROUP_LIMIT_SETTING
from chargetrace.plans.combinations import best_joint_explanation
from chargetrace.session import settings
from tests.support import (
    assert_same_rows,
    make_charge,
    read_confirmed_orders,
    june,
    line,
    make_payment,
    make_shipment,
    write_tables,
)

PRICES = st.lists(
    st.integers(-9, 3) | st.integers(-900, 200) | st.integers(-(10**12), 0),
    min_size=1,
    max_size=11,
)
UNITS = st.lists(st.integers(1, 2), min_size=4, max_size=4)
# Maps the lag in days between two orders and their combined charge to the expected number of matched lines.
PAIR_LAGS = {-17: 0, -16: 2, 2: 2, 6: 2, 56: 2, 57: 0}


@hypothesis_settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 3)),
        min_size=1,
        max_size=9,
        unique=True,
    ),
    UNITS,
    UNITS,
)
def test_allocation_achieves_max_flow(edges, demand, supply):
    consumers, suppliers = map(np.array, zip(*edges))
    flow = share_stock(
        consumers, np.array(demand)[consumers], suppliers, np.array(supply)[suppliers]
    )
    assert all(np.bincount(consumers, flow, minlength=4) <= demand) and min(flow) >= 0
    assert all(np.bincount(suppliers, flow, minlength=4) <= supply)
    # The maximum flow equals the minimum cut capacity.
    cut_capacities = (
        np.dot(cut_mask, demand)
        + sum(
            supply[supplier]
            for supplier in {
                supplier for consumer, supplier in edges if not cut_mask[consumer]
            }
        )
        for cut_mask in product([0, 1], repeat=4)
    )
    assert sum(flow) == min(cut_capacities)


@hypothesis_settings(database=None, deadline=None, max_examples=1000)
@given(PRICES, st.data())
def test_allocates_matching_subsets_of_any_size_while_available(prices, data):
    def find_matching_subsets(indices, amount):
        subsets = (
            subset
            for size in range(len(indices))
            for subset in combinations(sorted(indices), size + 1)
        )
        return [
            list(subset)
            for subset in subsets
            if sum(prices[i] for i in subset) == amount
        ]

    sums = [
        sum(price for price in prices if data.draw(st.booleans())) - offset
        for offset in (0, 1, 0)
    ]
    amounts = np.array([amount for amount in sums if amount < 0], int)
    indices = np.arange(len(prices))
    amount_indices, subsets = deal_parts(
        np.array(prices), len(prices), indices, amounts, np.full(len(amounts), 2)
    )
    remaining = set(indices.tolist())
    for i, amount in enumerate(amounts):
        allocated = [
            subset
            for amount_index, subset in zip(amount_indices, subsets)
            if amount_index == i
        ]
        if not find_matching_subsets(remaining, amount):
            assert allocated in (
                [[subset] for subset in find_matching_subsets(indices, amount)] or [[]]
            )
            continue
        for subset in allocated:
            assert subset in find_matching_subsets(remaining, amount)
            remaining -= set(subset)
        assert len(allocated) == 2 or not find_matching_subsets(remaining, amount)


def test_allocation_prefers_single_line_and_excludes_fee_only_subsets():
    prices = np.array([-5, -15, -20, -100, -7])
    assert deal_parts(
        prices, 4, np.arange(5), np.array([-20, -7, -107]), np.ones(3)
    ) == ([0, 2], [[2], [3, 4]])


@pytest.mark.parametrize(
    ("size", "places"),
    [(8, [7]), (9, [8]), (2000, [1999]), (9, [1, 7]), (101, [1, 99])],
)
def test_prefers_one_or_two_lines_over_larger_coincidental_matches(size, places):
    prices = -np.random.default_rng(size).choice(
        np.arange(1000, 90_000), size, replace=False
    )
    _, (subset,) = deal_parts(
        prices, size, np.arange(size), prices[places].sum(keepdims=True), np.ones(1)
    )
    assert len(subset) == len(places) and prices[subset].sum() == prices[places].sum()


def test_fully_allocates_thousand_line_order():
    prices = -10 * np.random.default_rng(1).integers(100, 20_000, 1000)
    amounts = prices.reshape(40, 25).sum(axis=1)
    amount_indices, subsets = deal_parts(
        prices, 1000, np.arange(1000), amounts, np.ones(40)
    )
    assert [
        prices[subset].sum() for subset in subsets
    ] == amounts.tolist() and amount_indices == list(range(40))
    assert sorted(i for subset in subsets for i in subset) == list(range(1000))


@pytest.fixture(scope="module")
def hard_cases(spark, tmp_path_factory):
    """Return each charge's matched lines and adjustments, using a separate owner for each case."""
    lines, charges = [], []

    def add_order(owner_id, order_id, day, prices):
        lines.extend(
            line(len(lines), order_id, june(day), price, owner_id=owner_id)
            for price in prices
        )

    def add_charges(owner_id, day, **amounts):
        charges.extend(
            make_charge(txn_id, june(day), amount, owner_id=owner_id)
            for txn_id, amount in amounts.items()
        )

    add_order(1, "A", 1, [-1_000_003 - 1009 * n for n in range(55)])
    add_order(2, "A", 1, [-1009 * 2**n for n in range(11)])
    add_order(3, "A", 1, [-1009 * 2**n for n in range(5)])
    add_order(4, "A", 1, [-1009 * 2**n for n in range(20)])
    add_charges(1, 2, one_of_55=-1_000_003 - 1009 * 40)
    add_charges(2, 2, two_of_11=-1009 * 0b100000010)
    add_charges(3, 57, four_of_5=-1009 * 0b11011)
    add_charges(3, 58, too_late=-1009 * 0b00100)
    add_charges(4, 2, all_but_two=-1009 * (2**20 - 1 - 0b101))
    add_order(5, "A", 1, [-200_000])
    add_order(5, "B", 1, [-200_010])
    add_charges(5, 2, rival1=-200_000, rival2=-200_000)
    add_order(6, "A", 1, [-73_450])
    add_order(6, "B", 1, [-51_230])
    add_charges(6, 2, face_value=-53_450, on_record=-43_460)
    # Each charge is closest to the order that the next charge needs, and the last charge has only one candidate.
    for index in range(251):
        add_order(7, f"W{index}", 40 * index, [-9990])
        add_charges(7, 40 * index + 41, **{f"chain{index}": -9990})
    add_order(8, "A", 1, [-1009 * 2**n for n in range(10)])
    add_order(9, "A", 1, [-1009 * 2**n for n in range(10)])
    add_order(10, "A", 1, [-10_090] * 30 + [-20_110] * 30)
    add_charges(8, 2, four_of_10=-1009 * 0b1001010010)
    add_charges(9, 2, five_of_10=-1009 * 0b0101010101)
    add_charges(10, 2, half_of_60=-10_090 * 13 - 20_110 * 17)
    # The charge matches a shipment exactly but is also one cent off another order's total.
    add_order(11, "A", 1, [-1009 * 2**n for n in range(10)])
    add_order(11, "B", 1, [-1009 * 0b1111000 - 10])
    add_charges(11, 2, shipped=-1009 * 0b1111000)
    for owner_id, lag in enumerate(PAIR_LAGS, 12):
        add_order(owner_id, "A", 1, [-301_230])
        add_order(owner_id, "B", 1, [-507_770])
        add_charges(owner_id, 1 + lag, **{f"pair{lag}": -809_000})
    add_order(20, "A", 1, [-301_230])
    add_order(20, "B", 5, [-507_770])
    add_charges(20, 7, lags_2_and_6=-809_000)
    # Each $20 line competes with two orders from 50 days earlier: one for the same amount and one for $5 more.
    for size in (8, 9):
        add_order(
            20 + size, "A", 51, [-20_000, *(-101_009 * 2**n for n in range(size - 1))]
        )
        add_order(20 + size, "B", 1, [-20_000])
        add_order(20 + size, "C", 1, [-25_000])
        add_charges(20 + size, 51, **{f"one_of_{size}": -20_000})
    shipment = make_shipment(1, "A", june(1), -1009 * 0b1111000, owner_id=11)
    payment = make_payment(1, "B", 7770, owner_id=6)
    tables = {
        "item_report": lines,
        "order_report": [shipment],
        "ledger_txns": charges,
        "gift_card_payments": [payment],
    }
    rows_by_txn_id = defaultdict(list)
    for row in best_joint_explanation(
        spark, write_tables(tmp_path_factory.mktemp("hard"), **tables)
    ).collect():
        rows_by_txn_id[row.txn_id] += [] if row.line_id is None else [row]
    return rows_by_txn_id


@pytest.mark.parametrize(
    ("txn_id", "count"),
    [
        ("one_of_55", 1),
        ("two_of_11", 2),
        ("four_of_5", 4),
        ("all_but_two", 18),
        ("too_late", 0),
    ],
)
def test_finds_unique_exact_match_in_order_of_any_size(hard_cases, txn_id, count):
    rows = hard_cases[txn_id]
    assert len(rows) == count and all(
        sum(item.item_total for item in rows) == row.amount for row in rows
    )


@pytest.mark.parametrize(
    ("txn_id", "count"), [("four_of_10", 4), ("five_of_10", 5), ("half_of_60", 30)]
)
def test_matches_subset_of_any_size_in_large_order(hard_cases, txn_id, count):
    rows = hard_cases[txn_id]
    assert len(rows) == count and sum(row.item_total for row in rows) == rows[0].amount


def test_larger_order_lowers_score_without_changing_match(hard_cases):
    (one_of_8,), (one_of_9,) = hard_cases["one_of_8"], hard_cases["one_of_9"]
    assert (
        (one_of_8.order_id, one_of_8.item_total)
        == (one_of_9.order_id, one_of_9.item_total)
        == ("A", -20_000)
    )
    assert 0.95 * one_of_8.score < one_of_9.score < one_of_8.score


def test_larger_subset_scores_lower(hard_cases):
    assert hard_cases["four_of_10"][0].score > hard_cases["five_of_10"][0].score


def test_prefers_shipment_of_large_order_over_approximate_match(hard_cases):
    assert [
        (row.order_id, row.shipment_ids, row.rounding) for row in hard_cases["shipped"]
    ] == [("A", "1", 0)] * 4


@pytest.mark.parametrize(("lag", "count"), PAIR_LAGS.items())
def test_matches_order_pair_across_full_date_window(hard_cases, lag, count):
    assert len(hard_cases[f"pair{lag}"]) == count


def test_longer_lag_in_order_pair_lowers_score_without_changing_match(hard_cases):
    rows = hard_cases["lags_2_and_6"]
    assert (
        sorted(row.order_id for row in rows) == ["A", "B"]
        and rows[0].score < hard_cases["pair2"][0].score
    )


def test_falls_back_to_order_one_cent_off_when_exact_match_is_taken(hard_cases):
    assert sorted(
        row.rounding for row in hard_cases["rival1"] + hard_cases["rival2"]
    ) == [0, 10]


def test_uses_only_recorded_gift_card_payments(hard_cases):
    assert [(row.payment_ids, row.gift_card) for row in hard_cases["on_record"]] == [
        ("1", 7770)
    ]
    assert hard_cases["face_value"] == []


def test_fully_matches_long_chain_of_competing_charges(hard_cases):
    assert [row.order_id for n in range(251) for row in hard_cases[f"chain{n}"]] == [
        f"W{n}" for n in range(251)
    ]


def test_adjusts_for_fees_gift_cards_and_rounding(spark, tmp_path):
    line_prices = [
        ("fees", -8000),
        ("gift", -41370),
        ("tax", -173110),
        ("x", -301230),
        ("y", -507770),
    ]
    line_prices += [
        ("pair", -620010),
        ("pair", -790070),
        ("paid", -2222220),
        ("parts", -4000000),
        ("parts", -5000000),
    ]
    lines = [
        line(i, order_id, june(10), price)
        for i, (order_id, price) in enumerate(line_prices)
    ]
    amounts = {
        "fees": -12990,
        "gift": -31370,
        "tax": -173130,
        "two": -809000,
        "first": -620010,
        "second": -1410080,
    }
    amounts |= {"again": -2222220, "part": -5000000}
    charges = [
        make_charge(txn_id, june(14), amount) for txn_id, amount in amounts.items()
    ]
    folder = write_tables(
        tmp_path,
        item_report=[*lines, line(99, "old", june(-8), -620010)],
        order_report=[
            make_shipment(
                1,
                "fees",
                june(10),
                -12990,
                shipping_charge="$5.99",
                total_promotions="$1.00",
            )
        ],
        ledger_txns=[
            *charges,
            make_charge("approved", june(11), -2222220, approved=True),
        ],
        gift_card_payments=[
            make_payment(10, "gift", 4000),
            make_payment(9, "gift", 6000),
        ],
    )
    # In isolation, "first" best matches line 5. That would leave "second" unmatched, so "first" gets the older line 99.
    expected = [
        ("fees", 0, -4990, 0, 0),
        ("gift", 1, 0, 10000, 0),
        ("tax", 2, 0, 0, -20),
        ("two", 3, 0, 0, 0),
        ("two", 4, 0, 0, 0),
        ("first", 99, 0, 0, 0),
        ("second", 5, 0, 0, 0),
        ("second", 6, 0, 0, 0),
        ("again", None, None, None, None),
        ("part", 9, 0, 0, 0),
    ]
    result_df = best_joint_explanation(spark, folder)
    assert_same_rows(
        result_df.select("txn_id", "line_id", "fees", "gift_card", "rounding"), expected
    )
    source_ids_df = result_df.select("txn_id", "shipment_ids", "payment_ids").dropna(
        thresh=2
    )
    assert_same_rows(source_ids_df, [("fees", "1", None), ("gift", None, "9,10")])


def test_matches_one_to_one_when_owner_exceeds_group_limit(spark, tmp_path):
    lines = [line(i, f"W{i}", june(i % 2), -7000) for i in range(12)]
    charges = [make_charge(f"t{i}", june(2), -7000) for i in range(12)]
    with settings(spark, {GROUP_LIMIT_SETTING: "12"}):
        result_df = best_joint_explanation(
            spark, write_tables(tmp_path, item_report=lines, ledger_txns=charges)
        )
    assert sorted(row.line_id for row in result_df.collect()) == list(range(12))


def test_result_is_independent_of_partitioning_and_enumeration_limit(
    spark, awkward, monkeypatch
):
    expected = best_joint_explanation(spark, awkward).collect()
    monkeypatch.setattr(joint, "LISTED_ENTRIES", 0)
    with settings(
        spark, {GROUP_LIMIT_SETTING: "1", "spark.sql.shuffle.partitions": "3"}
    ):
        assert_same_rows(best_joint_explanation(spark, awkward), expected)
