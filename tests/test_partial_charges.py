"""Tests for itemising charges that paid for a single shipment of an order."""

from itertools import combinations
from random import Random

import pytest

from chargetrace.cli import JOBS
from chargetrace.jobs.run import Run
from chargetrace.plans.combinations import shipment_contents
from chargetrace.plans.reconcile import itemise_partial_charges
from chargetrace.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    line,
    read_outbox_updates,
    make_shipment,
    write_tables,
)

FEES = "Fees Promotions Coupons"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    prices_by_order = {
        "A": {3: -1000, 1: -2000, 2: -4000, 4: -8000},
        "equal prices": {5: -110, 6: -110},
        "shared line": {7: -10, 8: -21, 9: -42, 10: -84},
        "repeated": {11: -500, 12: -600, 13: -701},
        "single": {14: -9001, 15: -9002},
        "whole": {16: -77},
    }
    shipments = [
        make_shipment(
            1, "A", june(1), -7990, shipping_charge="$5.99", total_promotions="$1.00"
        ),
        make_shipment(
            2, "A", june(1), -4000, shipping_charge="$1.00", total_promotions="$1.00"
        ),
        make_shipment(3, "A", june(1), -8000, shipping_charge="N/A"),
    ]
    totals_by_order = {
        "equal prices": [-110, -77],
        "shared line": [-31, -52, -84],
        "repeated": [-500, -500, -600],
    }
    totals_by_order |= {"single": [-9001], "whole": [-77]}
    shipment_rows = [
        (order_id, total)
        for order_id, totals in totals_by_order.items()
        for total in totals
    ]
    shipments += [
        make_shipment(i, order_id, None, total)
        for i, (order_id, total) in enumerate(shipment_rows, 4)
    ]
    amounts = {
        "fees": -7990,
        "one line": -4000,
        "unreadable": -8000,
        "two sets": -110,
        "shared": -31,
        "apart": -84,
    }
    amounts |= {
        "two shipments": -500,
        "twin": -600,
        "other twin": -600,
        "unsplit": -9001,
        "has an order": -77,
    }
    ledger = [
        make_charge(txn_id, june(99), amount) for txn_id, amount in amounts.items()
    ]
    ledger += [
        make_charge("categorised", june(1), -4000, category_name="Food"),
        make_charge("too early", june(-7), -4000),
    ]
    lines = [
        line(line_id, order_id, june(1), price)
        for order_id, prices in prices_by_order.items()
        for line_id, price in prices.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("books"),
        item_report=lines,
        order_report=shipments,
        ledger_txns=ledger,
    )


def test_assigns_first_applicable_outcome_to_each_charge(spark, folder):
    expected = [
        ("fees", "itemised", 1, "A", "(3 items)", 1, -2000, "Item 1"),
        ("fees", "itemised", 1, "A", "(3 items)", 2, -1000, "Item 3"),
        ("fees", "itemised", 1, "A", "(3 items)", 3, -4990, FEES),
        ("one line", "itemised", 2, "A", "Item 2", 0, None, None),
        ("apart", "itemised", 8, "shared line", "Item 10", 0, None, None),
    ]
    ids_by_outcome = {
        "contents_unknown": ["unreadable", "two sets", "shared"],
        "ambiguous": ["two shipments", "twin", "other twin"],
        "no_shipment": ["unsplit"],
    }
    expected += [
        (txn_id, outcome, None, None, None, 0, None, None)
        for outcome in ids_by_outcome
        for txn_id in ids_by_outcome[outcome]
    ]
    assert_same_rows(
        itemise_partial_charges(spark, folder).drop("owner_id", "amount"), expected
    )


def test_job_is_idempotent_and_dry_run_writes_nothing(spark, folder, tmp_path):
    job = JOBS["itemise_partial_charges"]
    tables = Tables(spark, folder)
    assert job(Run(tables, str(tmp_path), dry_run=True)).count() == 12 and not list(
        tmp_path.iterdir()
    )
    for _ in range(2):
        job(Run(tables, str(tmp_path)))
    splits = [
        {"amount": -2000, "memo": "Item 1"},
        {"amount": -1000, "memo": "Item 3"},
        {"amount": -4990, "memo": FEES},
    ]
    assert read_outbox_updates(tmp_path) == [
        {"id": "apart", "memo": "Item 10", "subtransactions": [], "flag_color": None},
        {
            "id": "fees",
            "memo": "(3 items)",
            "subtransactions": splits,
            "flag_color": None,
        },
        {"id": "one line", "memo": "Item 2", "subtransactions": [], "flag_color": None},
    ]
    assert spark.read.parquet(f"{tmp_path}/review").count() == 7


@pytest.mark.usefixtures("either_search")
def test_shipment_contents_match_brute_force_with_duplicate_zero_and_negative_prices(
    spark, tmp_path
):
    rng, lines, shipments, expected = Random(1), [], [], []
    for order_id in map(str, range(300)):
        prices = {
            len(lines) + i: rng.choice([2, 0, -1, -1, -2, -3, -6])
            for i in range(rng.randint(1, 6))
        }
        lines += [
            line(line_id, order_id, june(1), price) for line_id, price in prices.items()
        ]
        for total in range(-12, 3):
            subsets = [
                ids
                for n in (1, 2, 3)
                for ids in combinations(prices, n)
                if sum(map(prices.get, ids)) == total
            ]
            expected.append(
                (
                    len(shipments),
                    len(subsets),
                    ",".join(map(str, subsets[0])) if len(subsets) == 1 else None,
                )
            )
            shipments.append(make_shipment(len(shipments), order_id, june(1), total))
    contents = shipment_contents(
        spark, write_tables(tmp_path, item_report=lines, order_report=shipments)
    )
    assert_same_rows(
        contents.select("shipment_id", "combination_count", "line_ids"), expected
    )
