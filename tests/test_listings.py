"""Tests for listings, totals and audits against hand-computed results, with rows on both sides of each boundary."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from chargetrace.plans.catalog import QUERIES
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_charge,
    june,
    line,
    make_shipment,
    write_tables,
)

MAY = date(2021, 5, 1)
JUNE = date(2021, 6, 1)
AUGUST = date(2021, 8, 1)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def test_since_dates_are_seven_or_ten_days_before_first_order(query):
    lines = [
        line(1, "A", june(20), -1),
        line(2, "B", june(15), -1),
        line(3, "C", "pending", -1),
    ]
    lines += [
        line(4, "D", "3/8/98", -1, owner_id=2),
        line(5, "E", None, -1, owner_id=3),
    ]
    # B's shipment and line have different dates, so B yields no candidate for the memo job.
    shipments = [
        make_shipment(1, "A", june(20), -1),
        make_shipment(2, "B", june(12), -1),
        make_shipment(3, "C", "pending", -1),
    ]
    shipments += [make_shipment(4, "F", june(11), -1, owner_id=4)]
    ledger = [
        make_charge(f"t{day}", june(day), -1, account_name="Cash", approved=True)
        for day in (1, 2, 7, 8, 12, 13)
    ]
    ledger += [
        make_charge("other", june(30), -1, owner_id=3),
        make_charge("unreported", june(30), -1, owner_id=5),
    ]
    expected = [
        (1, june(13), june(8), june(2), 1, 3, 5),
        (2, None, date(1998, 3, 1), None, 0, 0, 0),
        (3, None, None, None, 0, 0, 0),
        (4, None, None, june(1), 0, 0, 0),
    ]
    assert_same_rows(
        query(
            "since_dates", item_report=lines, order_report=shipments, ledger_txns=ledger
        ),
        expected,
    )


def test_order_totals_count_duplicates_skip_unparseable_values_and_drop_offsetting_fees(
    query,
):
    amounts_by_order = {
        "fees": [("$10.00", "$1.00", "$5.99")],
        "promotion": [("$9.00", "$1.00", "$0.00")],
        "repeated": [("$1,000.50", "$0.00", "$2.00")] * 2,
        "cancel": [("$4.00", "$0.00", "$3.00"), ("$1.00", "$3.00", "$0.00")],
        "partly read": [("N/A", "$0.001", "$--"), ("$2.00", None, "USD 3.00")],
        "unread": [(None, "", "N/A")],
        "credited": [("$1.00", "$0.00", "-$2.00")],
        None: [("$1.00", "$0.00", "$1.00")],
    }
    rows = [
        (order_id, *row) for order_id, rows in amounts_by_order.items() for row in rows
    ]
    shipments = [
        make_shipment(
            i,
            order_id,
            june(i),
            total,
            total_promotions=promotions,
            shipping_charge=shipping,
        )
        for i, (order_id, total, promotions, shipping) in enumerate(rows)
    ]
    expected = [
        (1, "fees", 1, -10_000, -1000, -5990, -4990),
        (1, "promotion", 1, -9000, -1000, 0, 1000),
        (1, "repeated", 2, -2_001_000, 0, -4000, -4000),
        (1, "cancel", 2, -5000, -3000, -3000, None),
        (1, "partly read", 2, -2000, -1, 0, 1),
        (1, "unread", 1, 0, 0, 0, None),
        (1, "credited", 1, -1000, 0, 2000, None),
        (2, "fees", 1, -7, 0, 0, None),
    ]
    shipments.append(make_shipment(99, "fees", None, -7, owner_id=2))
    assert_same_rows(query("order_totals", order_report=shipments), expected)


def test_card_listing_filters_by_exact_account_and_start_date_and_excludes_exact_payee(
    query,
):
    start_date = date(2021, 1, 1)
    payees = {
        "first day": "Web Shop",
        "no payee": None,
        "lower case": "audio club",
        "padded": "Audio Club ",
    }
    ledger = [
        make_charge(txn_id, start_date, -12_500, payee_name=payee)
        for txn_id, payee in payees.items()
    ]
    ledger += [
        make_charge(
            "inflow",
            june(99),
            1,
            payee_name="Transfer",
            transfer_transaction_id="x",
            memo="paid off",
        ),
        make_charge("day before", date(2020, 12, 31), -1),
        make_charge("subscription", start_date, -1, payee_name="Audio Club"),
        make_charge("approved", start_date, -1, approved=True),
        *(
            make_charge(account, start_date, -1, account_name=account)
            for account in ("SHOP Card ", "shop card", "My SHOP Card")
        ),
    ]
    expected = [
        (1, txn_id, start_date, payee, None, Decimal("12.500"))
        for txn_id, payee in payees.items()
    ]
    expected += [(1, "inflow", june(99), "Transfer", "paid off", Decimal("-0.001"))]
    assert_same_rows(query("charges_excluding_payee", ledger_txns=ledger), expected)


def test_review_view_looks_back_forty_days_and_reports_spend_as_decimal(query):
    start_date = date(2021, 5, 21)
    ledger = [
        make_charge("first day", start_date, -12_500, memo="mine"),
        make_charge(
            "future",
            june(99),
            1,
            account_name="Cash",
            payee_name=None,
            category_name=None,
        ),
        make_charge("largest", start_date, -999_999_999_999_999),
        make_charge("day before", date(2021, 5, 20), -1),
        make_charge("approved", start_date, -1, approved=True),
    ]
    common_values = (start_date, "Web Shop", "SHOP Card", "Uncategorized")
    result = query("review_view", ledger_txns=ledger)
    assert result.dtypes[-1] == ("spent", "decimal(18,3)")
    expected = [
        (1, "first day", *common_values, "mine", Decimal("12.500")),
        (1, "future", june(99), None, "Cash", None, None, Decimal("-0.001")),
        (1, "largest", *common_values, None, Decimal("999999999999.999")),
    ]
    assert_same_rows(result, expected)


def test_audit_sample_selects_fifty_lowest_hashes_per_month_and_outcome(query):
    flagged_ids = [f"t{i}" for i in range(51)]
    result = query(
        "audit_sample",
        item_report=[line(1, "A", MAY, -1)],
        order_report=[
            make_shipment(i, "A", MAY, total) for i, total in enumerate([-1, -2, -2])
        ],
        ledger_txns=[make_charge(txn_id, june(30), -9) for txn_id in flagged_ids]
        + [
            make_charge("may", june(0), -9),
            make_charge("one", JUNE, -1),
            make_charge("two", JUNE, -2),
        ],
    )
    sampled_ids = sorted(
        flagged_ids, key=lambda txn_id: sha256(txn_id.encode()).hexdigest()
    )[:50]
    expected = [
        (JUNE, "flagged", i, 1, txn_id, -9, 51)
        for i, txn_id in enumerate(sampled_ids, 1)
    ]
    expected += [
        (MAY, "flagged", 1, 1, "may", -9, 1),
        (JUNE, "memoed", 1, 1, "one", -1, 1),
    ]
    assert_same_rows(result, [*expected, (JUNE, "held", 1, 1, "two", -2, 1)])


def test_order_balance_audit_assigns_first_applicable_verdict(query):
    prices = [
        ("even", -700),
        ("even", -300),
        ("off", -1000),
        ("smudged", -1000),
        ("smudged", "N/A"),
        ("lost", "N/A"),
    ]
    shipments = [
        make_shipment(
            1, "even", JUNE, -2500, shipping_charge="$2.00", total_promotions="$0.50"
        )
    ]
    shipments += [
        make_shipment(2, "off", MAY, -1001),
        make_shipment(3, "smudged", JUNE, -1000),
        make_shipment(4, "bare", JUNE, None),
    ]
    lines = [
        line(i, order_id, JUNE, price)
        for i, (order_id, price) in enumerate([*prices, (None, -1)])
    ]
    expected = [
        (1, "even", 2, 1, -1000, -1500, -2500, 0, "balanced"),
        (1, "off", 1, 1, -1000, 0, -1001, -1, "unbalanced"),
        (1, "smudged", 2, 1, -1000, 0, -1000, 0, "unreadable"),
        (1, "lost", 1, 0, 0, 0, 0, 0, "no_shipments"),
        (1, "bare", 0, 1, 0, 0, 0, 0, "no_lines"),
    ]
    assert_same_rows(
        query("order_balance_audit", item_report=lines, order_report=shipments),
        expected,
    )


def test_lines_are_ranked_by_combination_support_and_ties_share_rank(query):
    lines = [
        line(i, "A", june(29), price)
        for i, price in enumerate([-10, -20, -20, -30, -500], 1)
    ]
    ledger = [
        make_charge("thirty", june(30), -30),
        make_charge("ten", june(30), -10),
        make_charge("none", june(30), -7),
    ]
    expected = [(1, "thirty", 1, 3, 2, 2 / 3, 1, 1), (1, "ten", 1, 1, 1, 1.0, 1, 1)]
    expected += [(1, "thirty", line_id, 3, 1, 1 / 3, 2, 0) for line_id in (2, 3, 4)]
    assert_same_rows(
        query("combination_line_support", item_report=lines, ledger_txns=ledger),
        expected,
    )


def test_matched_amount_is_ambiguous_with_multiple_charges_or_shipments(query):
    shipment_rows = [
        ("A", MAY, -1),
        ("A", JUNE, -1),
        (None, "pending", -1),
        ("B", None, -2),
        ("C", JUNE, -3),
    ]
    shipment_rows += [("D", JUNE, -4), ("E", JUNE, -4)]
    ledger = [
        make_charge(f"t{i}", AUGUST, amount)
        for i, amount in enumerate([-1, -2, -2, -3, -5, -5])
    ]
    ledger += [
        make_charge("approved", JUNE, -3, approved=True),
        make_charge("not mine", JUNE, -4, owner_id=2),
    ]
    shipments = [make_shipment(i, *row) for i, row in enumerate(shipment_rows)]
    expected = [(1, -1, 1, 3, 3, 1, MAY, JUNE), (1, -2, 2, 1, 2, 1, None, None)]
    assert_same_rows(
        query("ambiguous_amounts", order_report=shipments, ledger_txns=ledger), expected
    )


def test_match_accuracy_scores_each_method_against_latest_confirmation(query):
    orders = [
        ("A", 10, -1),
        ("B", 10, -2),
        ("C", 20, -2),
        ("D", 4, -3),
        ("E", 10, -40),
        ("E", 10, -50),
    ]
    amounts = {
        "sole": -1,
        "nearer": -2,
        "six days": -3,
        "whole": -90,
        "unconfirmed": -1,
    }
    confirmations = [
        ("sole", "A", 2),
        ("sole", "Z", 1),
        ("nearer", "C", 1),
        ("six days", "D", 1),
        ("whole", "E", 1),
    ]
    result = query(
        "match_accuracy",
        item_report=[
            line(i, order_id, june(day), total)
            for i, (order_id, day, total) in enumerate(orders)
        ],
        order_report=[
            make_shipment(i, order_id, june(day), total)
            for i, (order_id, day, total) in enumerate(orders)
        ],
        ledger_txns=[
            make_charge(txn_id, june(10), amount) for txn_id, amount in amounts.items()
        ],
        confirmed_matches=[
            {
                "txn_id": txn_id,
                "owner_id": 1,
                "order_id": order_id,
                "confirmed_at": LOADED_AT.replace(hour=hour),
            }
            for txn_id, order_id, hour in confirmations
        ],
    )
    expected = [
        ("amount", 4, 2, 2),
        ("date_band", 4, 2, 1),
        ("nearest_date", 4, 3, 2),
        ("whole_order", 4, 3, 3),
    ]
    assert_same_rows(result, expected)


def test_pending_aging_buckets_charges_at_7_30_and_90_days(query):
    ledger = [
        make_charge(f"t{age}", june(30 - age), -100 - age)
        for age in (-1, 7, 8, 30, 31, 90)
    ]
    ledger += [
        make_charge("t91", june(-61), 5, flag_color="red"),
        make_charge("approved", JUNE, -1, approved=True),
    ]
    shipment_rows = [
        (18, -107),
        (17, -107),
        (27, -108),
        (28, -108),
        (-1, -131),
        (-1, -131),
        (-54, -190),
    ]
    shipments = [
        make_shipment(i, "A", june(day), total)
        for i, (day, total) in enumerate(shipment_rows)
    ]
    expected = [
        (1, "week", 2, -206, june(23), 1, 0),
        (1, "month", 2, -238, june(0), 1, 0),
        (1, "quarter", 2, -321, june(-60), 0, 0),
        (1, "older", 1, 5, june(-61), 0, 1),
    ]
    assert_same_rows(
        query("pending_aging", order_report=shipments, ledger_txns=ledger), expected
    )


def test_each_transaction_is_counted_in_exactly_one_queue_combination(query):
    ledger = [
        make_charge("all", MAY, -1),
        make_charge("no payee", JUNE, -2, payee_name=None),
        make_charge("approved", JUNE, -4, approved=True),
        make_charge("other account", JUNE, -8, account_name="WORKSHOP Fund"),
        make_charge("named transfer", AUGUST, -16, payee_name="Transfer : Cash"),
        make_charge("linked transfer", JUNE, 32, transfer_transaction_id="x"),
        make_charge("no category", JUNE, -64, category_name=None),
        make_charge("elsewhere", JUNE, -128, account_name="shop card"),
    ]
    expected = [
        (1, True, True, True, 2, -3, MAY, JUNE),
        (1, False, True, False, 1, -4, JUNE, JUNE),
        (1, True, True, False, 2, -24, JUNE, AUGUST),
        (1, True, False, True, 2, -32, JUNE, JUNE),
        (1, False, False, False, 1, -128, JUNE, JUNE),
    ]
    assert_same_rows(query("charge_queues", ledger_txns=ledger), expected)


def test_stored_splits_balance_only_if_no_amount_is_null(query):
    splits_by_txn = {
        "even": [{"amount": -5, "memo": "a"}] * 2,
        "off": [{"amount": -9, "memo": "  "}],
        "gaps": [{"amount": -10, "memo": "\t"}, {"amount": None, "memo": None}, None],
        "empty": [],
        "null": None,
    }
    ledger = [
        make_charge(txn_id, JUNE, -10, subtransactions=splits)
        for txn_id, splits in splits_by_txn.items()
    ]
    expected = [
        (1, "even", -10, 2, -10, 0, "balanced", 0),
        (1, "off", -10, 1, -9, -1, "unbalanced", 1),
    ]
    expected += [(1, "gaps", -10, 3, -10, 0, "missing_amount", 2)]
    assert_same_rows(query("split_integrity", ledger_txns=ledger), expected)


def test_payees_within_edit_distance_one_are_grouped_transitively(query):
    names = [
        "Bakery",
        "BAKERY #12",
        "Bakry",
        "Bakry",
        "Bakri",
        "Bakri",
        "Bkaery",
        "123",
        None,
    ]
    ledger = [
        make_charge(f"t{i}", JUNE, -1, payee_name=name, owner_id=i)
        for i, name in enumerate(names)
    ]
    ledger += [
        make_charge(
            "transfer", JUNE, -1, payee_name="Bakry", transfer_transaction_id="x"
        )
    ]
    aliases = [
        ("Bakery", "bakery", 1),
        ("BAKERY #12", "bakery", 1),
        ("Bakry", "bakry", 2),
        ("Bakri", "bakri", 2),
    ]
    expected = [
        *((*row, "bakery", "Bakri") for row in aliases),
        ("Bkaery", "bkaery", 1, "bkaery", "Bkaery"),
    ]
    assert_same_rows(query("payee_alias_groups", ledger_txns=ledger), expected)


def test_monthly_reconciliation_carries_running_difference_across_empty_months(query):
    shipment_rows = [(june(0), -10), (JUNE, -20), (JUNE, "N/A"), ("pending", -40)]
    ledger = [
        make_charge("a", JUNE, -10, approved=True),
        make_charge("refund", june(30), 3),
        make_charge("b", AUGUST, -20),
    ]
    ledger += [
        make_charge("transfer", JUNE, 99, transfer_transaction_id="x"),
        make_charge("c", JUNE, -99, account_name="Cash"),
    ]
    shipments = [make_shipment(i, "A", *row) for i, row in enumerate(shipment_rows)]
    expected = [
        (1, MAY, 1, 0, -10, 0, 10, 10),
        (1, JUNE, 2, 2, -20, -7, 13, 23),
        (1, AUGUST, 0, 1, 0, -20, -20, 3),
    ]
    assert_same_rows(
        query("monthly_reconciliation", order_report=shipments, ledger_txns=ledger),
        expected,
    )


def test_category_spend_rolls_up_to_group_and_month(query):
    categories = [
        {"category_id": name[0], "category_name": name, "group_name": "Home"}
        for name in ("Food", "Tools")
    ]
    ledger = [
        make_charge("a", JUNE, -1, category_id="F"),
        make_charge("b", june(30), -2, category_id="T", approved=True),
    ]
    ledger += [
        make_charge("unknown", JUNE, 4, category_id="?"),
        make_charge("none", JUNE, -8, account_name="Cash"),
    ]
    ledger += [
        make_charge(
            "transfer", june(31), -16, category_id="F", transfer_transaction_id="x"
        )
    ]
    expected = [
        ("category", "Home", "Food", 1, -1, -1),
        ("category", "Home", "Tools", 1, -2, 0),
        ("category", "(none)", "(none)", 2, -4, 4),
        ("group", "Home", None, 2, -3, -1),
        ("group", "(none)", None, 2, -4, 4),
        ("month", None, None, 4, -7, 3),
    ]
    result = query("category_spend", ledger_txns=ledger, budget_categories=categories)
    assert_same_rows(result, [(1, JUNE, *row) for row in expected])


def test_frequent_amounts_require_minimum_support_of_one_in_two_thousand(query):
    totals = ["$5.90", "5.9", "$7.00", "N/A", "N/A", *["$0.00"] * 3997]
    shipments = [
        make_shipment(i, "A", JUNE, total, owner_id=i) for i, total in enumerate(totals)
    ]
    assert_same_rows(
        query("frequent_amounts", order_report=shipments),
        [(-5900, 2, 4000), (0, 3997, 4000)],
    )
