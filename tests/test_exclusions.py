"""Tests for inferring which payees have no orders from each owner's history and other owners' votes."""

from chargetrace.plans.ledger import charges_awaiting_orders, payee_exclusions
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    make_shipment,
    write_tables,
)

ORDERED, NEVER_ORDERED = -1000, -7990


def make_charge_history(
    owner_id, payee, unmatched_count, matched_count=0, approved=True
):
    amounts = [NEVER_ORDERED] * unmatched_count + [ORDERED] * matched_count
    fields = {"owner_id": owner_id, "payee_name": payee, "approved": approved}
    return [
        make_charge(f"{owner_id}/{payee}/{i}", june(2), amount, **fields)
        for i, amount in enumerate(amounts)
    ]


def books(folder, *histories):
    ledger = [row for history in histories for row in history]
    shipments = [
        make_shipment(owner_id, "A", june(1), ORDERED, owner_id=owner_id)
        for owner_id in range(1, 9)
    ]
    return write_tables(folder, ledger_txns=ledger, order_report=shipments)


def test_covered_and_matched_counts_at_date_window_boundaries(spark, tmp_path):
    shipments = [
        make_shipment(1, "A", june(1), -1000),
        make_shipment(2, "A", june(1), -2000),
        make_shipment(3, "A", june(1), "N/A"),
    ]
    shipments += [
        make_shipment(4, None, june(1), -10),
        make_shipment(5, None, june(1), -20),
        make_shipment(6, "B", None, -7),
    ]
    shipments += [make_shipment(7, "C", june(1), -5, owner_id=2)]
    cases = {
        "tooearly": (-17, -1000, 0, 0),
        "earliest": (-16, -1000, 1, 1),
        "latest": (56, -2000, 1, 1),
        "toolate": (57, -2000, 0, 0),
        "wholeorder": (0, -3000, 1, 1),
        "sumwithoutorder": (0, -30, 1, 0),
        "undated": (0, -7, 1, 0),
        "otherowner": (0, -5, 1, 0),
    }
    ledger = [
        make_charge(name, june(1 + lag), amount, payee_name=name)
        for name, (lag, amount, *_) in cases.items()
    ]
    ledger += [
        make_charge("refund", june(1), 1000),
        make_charge("transfer", june(1), -1000, transfer_transaction_id="x"),
    ]
    ledger += [
        make_charge("cash", june(1), -1000, account_name="Cash"),
        make_charge("digits", june(1), -1, payee_name="42"),
    ]
    exclusions_df = payee_exclusions(
        spark, write_tables(tmp_path, ledger_txns=ledger, order_report=shipments)
    )
    expected = [(name, *case[2:]) for name, case in cases.items()]
    assert_same_rows(exclusions_df.select("payee_key", "covered", "matched"), expected)


def test_exclusion_covers_payee_name_variants_and_is_scoped_to_owner(spark, tmp_path):
    payee_names = ["AUDIO CLUB*123", "audio-club", "Audio Clubs", None, "42"]
    pending = [
        make_charge_history(1, payee, 1, approved=False) for payee in payee_names
    ] + [make_charge_history(2, "Audio Club", 1, 0, False)]
    folder = books(tmp_path, make_charge_history(1, "Audio Club", 3), *pending)
    result_df = charges_awaiting_orders(spark, folder).select("owner_id", "payee_name")
    assert_same_rows(
        result_df, [(1, "Audio Clubs"), (1, None), (1, "42"), (2, "Audio Club")]
    )


def test_empty_input_returns_no_charges(spark, tmp_path):
    assert charges_awaiting_orders(spark, write_tables(tmp_path)).collect() == []
