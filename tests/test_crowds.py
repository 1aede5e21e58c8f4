"""Check that skew handling for high-volume owners gives the same results without cross joining charges and orders."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace import session
from chargetrace.operators import baskets, crowds, joint, price_pairs
from chargetrace.operators.kernels import min_subset_sizes
from chargetrace.operators.skew import GROUP_LIMIT_SETTING
from chargetrace.plans.combinations import best_joint_explanation
from chargetrace.rules import DEFAULT_RULES
from chargetrace.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    line,
    make_payment,
    make_shipment,
    measure_shuffle_bytes,
    write_tables,
)

LAG_PENALTIES = np.array(
    [max(0.15 * (lag - 3), 0.5 * -lag, 0.0) for lag in range(-16, 57)]
)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(-9, 3) | st.integers(-900, 200) | st.just(-(10**12)), max_size=9
    ),
    st.integers(-999, 9),
)
def test_min_subset_sizes_match_exhaustive_search(prices, min_amount):
    min_sizes = {0: 0}
    for price in prices:
        min_sizes |= {
            total + price: min(size + 1, min_sizes.get(total + price, 99))
            for total, size in min_sizes.items()
        }
    for amounts in (list(range(min_amount, min_amount + 40)), list(min_sizes)):
        expected = [min_sizes.get(amount, len(prices) + 1) for amount in amounts]
        assert min_subset_sizes(prices, np.array(amounts)).tolist() == expected


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write tables for a high-volume owner whose orders vary in size and match many charges by chance."""
    rng = Random(5)
    order_dates = [june(rng.randrange(90)) for _ in range(160)]
    order_indices = [
        order
        for order in range(160)
        for _ in range(rng.choice([1, 1, 1, 1, 2, 2, 3, 9, 12, 30]))
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        item_report=[
            line(n, f"W{i}", order_dates[i], -250 * rng.randrange(-5, 200))
            for n, i in enumerate(order_indices)
        ],
        order_report=[
            make_shipment(i, f"W{i}", order_dates[i], -9000, shipping_charge="$4.00")
            for i in range(0, 160, 3)
        ],
        gift_card_payments=[make_payment(i, f"W{i}", 2500) for i in range(0, 160, 7)],
        ledger_txns=[
            make_charge(f"t{n}-{copy}", day, amount)
            for n in range(150)
            for day, amount in [
                (
                    june(rng.randrange(90)),
                    -250 * rng.choice([16, *rng.sample(range(1, 900), 9)]),
                )
            ]
            for copy in range(rng.choice([1, 1, 1, 3]))
        ],
    )


@pytest.fixture(scope="module")
def needs_and_orders(spark, busy):
    tables = Tables(spark, busy)
    charge_groups = (
        tables.ledger.groupBy("owner_id", "amount", "txn_date")
        .count()
        .withColumnRenamed("count", "wanted")
    )
    orders = baskets.build_order_inventory(
        tables.lines, tables.shipments, tables.gift_payments
    )
    return session.materialize_as_parquet(
        charge_groups
    ), session.materialize_as_parquet(orders)


def test_skew_path_finds_same_partial_order_matches_as_default_path(needs_and_orders):
    charge_groups, orders = needs_and_orders
    orders = orders.where(f"size(free) > {joint.LISTED_ENTRIES}")
    baseline = session.materialize_as_parquet(
        joint._parts(charge_groups, charge_groups, orders, DEFAULT_RULES)
    )
    for cost_limit in (9.0, math.inf):
        parts = session.materialize_as_parquet(
            crowds.find_parts_below_cost(
                charge_groups, orders, baseline.limit(0), 16, LAG_PENALTIES, cost_limit
            )
        )
        options = joint._build_part_options(parts.where("places IS NOT NULL"))
        assert_same_rows(
            *(
                df.where(df.penalty < cost_limit + joint.PART_PENALTY)
                for df in (options, baseline)
            )
        )
        assert math.isinf(cost_limit) or options.count() < baseline.count() / 2
    assert_same_rows(
        parts.groupBy("amount", "txn_date").sum("offered"),
        baseline.groupBy("amount", "txn_date").count(),
    )


@pytest.mark.parametrize("limit", ["250000", "100"])
def test_pruned_pair_search_matches_exhaustive_search(
    spark, needs_and_orders, monkeypatch, limit
):
    charge_groups, orders = needs_and_orders
    buckets = joint._aggregate_buckets(joint._with_bucket_key(orders))
    monkeypatch.setattr(joint, "_PAIRS_PER_PASS", 2)
    with monkeypatch.context() as patched:
        patched.setattr(
            joint,
            "complementary_prices",
            lambda *args: price_pairs.complementary_prices(*args[:4]),
        )
        expected = joint._build_basket_pair_options(
            charge_groups, buckets, DEFAULT_RULES, LAG_PENALTIES
        ).collect()
    for name, value in {"FEW_ROWS": 0, "FIRST_PRICES": 6, "LOOKUPS": 50}.items():
        monkeypatch.setattr(price_pairs, name, value)
    with session.settings(spark, {GROUP_LIMIT_SETTING: limit}):
        assert_same_rows(
            joint._build_basket_pair_options(
                charge_groups, buckets, DEFAULT_RULES, LAG_PENALTIES
            ),
            expected,
        )
    assert len(expected) > 100


def test_assignment_pass_is_independent_of_skew_threshold(
    needs_and_orders, monkeypatch
):
    def run_pass():
        candidates, assigned = joint._run_assignment_pass(
            *needs_and_orders, DEFAULT_RULES, LAG_PENALTIES, hot=False
        )
        return (
            candidates.groupBy("amount", "txn_date").sum("offered").collect(),
            assigned.collect(),
        )

    baseline = run_pass()
    monkeypatch.setattr(joint, "QUEUED_NEEDS", 20)
    for actual, expected in zip(run_pass(), baseline):
        assert_same_rows(actual, expected)
    assert {"part", "two_orders"} <= {row.method for row in baseline[1]} and max(
        row.penalty for row in baseline[1]
    ) > 12


def test_orders_are_not_reshuffled_per_day_and_amount_range(spark, tmp_path):
    rng = Random(1)
    lines = [
        line(n, f"W{n}", june(n % 20), -1000 * rng.randrange(1, 5000))
        for n in range(1500)
    ]
    charges = [
        make_charge(f"t{n}", june(n % 20), -1000 * rng.randrange(1, 9000) - 500)
        for n in range(1500)
    ]
    input_dir = write_tables(tmp_path, item_report=lines, ledger_txns=charges)
    assert (
        measure_shuffle_bytes(
            spark, lambda: best_joint_explanation(spark, input_dir).collect()
        )
        < 1500 * 3000
    )
