"""Tests for itemising charges for orders partially paid by gift card."""

import pytest

from chargetrace.cli import JOBS
from chargetrace.jobs.run import Run
from chargetrace.plans.reconcile import itemise_gift_charges
from chargetrace.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    line,
    make_payment,
    read_outbox_updates,
    make_shipment,
    write_tables,
)

SPLITS = [
    (-20_000, "Item 0"),
    (-5000, "Item 1"),
    (10_000, "Gift Card"),
    (-2000, "Fees Promotions Coupons"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    line_prices = [
        ("A", -20_000),
        ("A", -5000),
        ("B", -300),
        ("C", -400),
        ("D", -700),
        ("E", -900),
        ("F", -800),
        ("G", -50),
    ]
    gift_payments = [
        ("A", 5000),
        ("A", 5000),
        ("A", "N/A"),
        ("B", 100),
        ("C", 200),
        ("D", 100),
        ("E", 100),
        ("G", 10),
    ]
    shipments = [make_shipment(1, "A", june(1), -27_000, shipping_charge="$2.00")]
    shipments += [make_shipment(2, "no lines", june(1), -33, shipping_charge="$0.033")]
    amounts = {
        "gift": -17_000,
        "two orders": -200,
        "twin": -600,
        "other twin": -600,
        "has an order": -800,
    }
    amounts |= {"unshipped": -40, "no lines": -30, "one payment": -22_000}
    return write_tables(
        tmp_path_factory.mktemp("books"),
        item_report=[
            line(i, order_id, june(1), price)
            for i, (order_id, price) in enumerate(line_prices)
        ],
        order_report=shipments
        + [
            make_shipment(i, order_id, june(1), -1)
            for i, order_id in enumerate("BCDEF", 3)
        ],
        ledger_txns=[
            make_charge(txn_id, june(2), amount) for txn_id, amount in amounts.items()
        ],
        gift_card_payments=[
            make_payment(i, *payment)
            for i, payment in enumerate([*gift_payments, ("no lines", 3), (None, 1)])
        ]
        + [make_payment(99, "A", 1000, owner_id=2)],
    )


def test_itemises_only_one_to_one_amount_matches(spark, folder):
    expected = [
        ("gift", "itemised", "A", "(4 items)", split_no, *split)
        for split_no, split in enumerate(SPLITS, 1)
    ]
    unitemised = {
        "ambiguous": ["two orders", "twin", "other twin"],
        "no_order": ["unshipped", "no lines", "one payment"],
    }
    expected += [
        (txn_id, outcome, None, None, 0, None, None)
        for outcome in unitemised
        for txn_id in unitemised[outcome]
    ]
    assert_same_rows(
        itemise_gift_charges(spark, folder).drop("owner_id", "amount"), expected
    )


def test_job_writes_splits_that_sum_to_charge_amount(spark, folder, tmp_path):
    JOBS["itemise_gift_charges"](Run(Tables(spark, folder), str(tmp_path)))
    splits = [{"amount": amount, "memo": memo} for amount, memo in SPLITS]
    assert read_outbox_updates(tmp_path) == [
        {
            "id": "gift",
            "memo": "(4 items)",
            "subtransactions": splits,
            "flag_color": None,
        }
    ]
    assert spark.read.parquet(f"{tmp_path}/review").count() == 6
