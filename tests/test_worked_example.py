"""End-to-end tests on a month of synthetic data for one owner, from CSV and JSON inputs to output payloads."""

import json
from pathlib import Path

import pytest

from chargetrace.cli import JOBS, main
from chargetrace.operators import memos
from chargetrace.plans import combinations, orders, reconcile
from chargetrace.rules import Rules
from chargetrace.sources.tables import Inputs, Tables
from tests.support import assert_same_rows, make_response_body, make_charge

ITEMS_CSV = """Order Date,Order ID,Title,Item Total
03/10/21,A,USB cable,$12.50
03/11/21,B,"Stainless steel frying pan, 12"" with glass lid",$30.00
03/11/21,B,Spatula,$4.25
03/12/21,C,Notebook,$8.00
03/13/21,D,Pencil,$2.01
03/25/21,E,Tea,$12.50
03/14/21,F,Lamp,$20.00
03/14/21,F,Bulb,$4.50
03/15/21,G,Item with no order row,$7.00
03/16/21,I,Laptop,"$1,234.50"
"""
ORDERS_CSV = """Order Date,Order ID,Shipping Charge,Total Promotions,Total Charged
03/10/21,A,$0.00,$0.00,$12.50
03/11/21,B,$5.99,$5.99,$34.25
03/12/21,C,$5.99,$1.00,$12.99
03/13/21,D,$0.00,$0.00,$2.01
03/25/21,E,$0.00,$0.00,$12.50
03/14/21,F,$0.00,$0.00,$20.00
03/14/21,F,$0.00,$0.00,$4.50
03/15/21,H,$3.00,$0.00,$3.00
03/16/21,I,$0.00,$0.00,"$1,234.50"
"""
LEDGER = [
    make_charge("two orders", "2021-03-12", -12500),
    make_charge("five days", "2021-03-16", -34250),
    make_charge("six days", "2021-03-18", -12990),
    make_charge("odd cents", "2021-03-13", -2010, flag_color="blue", memo="mine"),
    make_charge("one parcel", "2021-03-15", -20000),
    make_charge("no lines", "2021-03-15", -3000),
    make_charge("no order", "2021-03-20", -99990),
    make_charge("approved", "2021-03-16", -1234500, approved=True),
    make_charge("transfer", "2021-03-17", 50000, transfer_transaction_id="other leg"),
    make_charge("too early", "2021-03-02", -8000),
]


@pytest.fixture(scope="module")
def downloads(tmp_path_factory) -> Path:
    download_dir = tmp_path_factory.mktemp("downloads")
    for name, text in {
        "items.csv": ITEMS_CSV,
        "orders.csv": ORDERS_CSV,
        "ledger.json": make_response_body(LEDGER),
    }.items():
        (download_dir / name).write_text(text)
    return download_dir


@pytest.fixture
def inputs(downloads) -> Inputs:
    filenames = {
        "item_report": "items.csv",
        "order_report": "orders.csv",
        "ledger_txns": "ledger.json",
    }
    return Inputs(
        paths={table: str(downloads / name) for table, name in filenames.items()}
    )


@pytest.fixture
def run_job(spark, inputs, tmp_path, capsys):
    def run(job_name: str, *options: str) -> dict:
        path_args = [
            f"--{option}={path}"
            for option, path in zip(
                ("items", "orders", "ledger"), inputs.paths.values()
            )
        ]
        main(["job", job_name, *path_args, f"--output={tmp_path}", *options])
        return json.loads(capsys.readouterr().out)

    return run


def get_matched_orders(result_df) -> dict[str, str]:
    """Map each transaction ID to its sorted, concatenated order IDs, with ``!`` marking a red flag."""
    labels_by_txn = {}
    for row in result_df.collect():
        labels_by_txn.setdefault(row.txn_id, set()).update(
            [row.order_id or "", "!" * (row.flag_color == "red")]
        )
    return {txn_id: "".join(sorted(labels)) for txn_id, labels in labels_by_txn.items()}


def get_updates_by_id(report: dict) -> dict[str, dict]:
    updates_dir = Path(report["updates"]["path"].removeprefix("file:"))
    (payload,) = [
        text
        for part in updates_dir.glob("part-*")
        for text in part.read_text().splitlines()
    ]
    assert list(json.loads(payload)) == ["transactions"]
    return {update["id"]: update for update in json.loads(payload)["transactions"]}


MATCHES_BY_AMOUNT = {
    "two orders": "AE",
    "five days": "B",
    "six days": "C",
    "odd cents": "D",
    "one parcel": "F",
}


def test_memos_match_shipments_by_amount(spark, inputs):
    flagged = dict.fromkeys(["no lines", "no order", "transfer"], "!")
    assert (
        get_matched_orders(reconcile.reconcile_memos(spark, inputs))
        == MATCHES_BY_AMOUNT | flagged
    )
    assert (
        get_matched_orders(reconcile.reconcile_matched_only(spark, inputs))
        == MATCHES_BY_AMOUNT
    )


def test_splits_match_whole_orders(spark, inputs):
    overrides = {"one parcel": "!", "no lines": "H", "no order": "!", "approved": "I"}
    assert (
        get_matched_orders(reconcile.reconcile_splits(spark, inputs))
        == MATCHES_BY_AMOUNT | overrides
    )


def test_date_band_matches_within_five_days(spark, inputs):
    flagged = dict.fromkeys(["six days", "no order", "transfer", "too early"], "!")
    expected = MATCHES_BY_AMOUNT | flagged | {"two orders": "A", "no lines": "!H"}
    assert get_matched_orders(reconcile.reconcile_date_band(spark, inputs)) == expected


@pytest.mark.parametrize(
    ("query", "memo"),
    [
        (
            orders.memo_list,
            "(2): [30.0, 4.25] -- ['Stainless steel frying pan, 12\" wit...', 'Spatula...']",
        ),
        (
            orders.memo_bracketed,
            '(2): [$30.00; $4.25]; [Stainless steel frying pan, 12" wit...; Spatula...]',
        ),
        (
            orders.order_digest,
            '(2) 30.0; 4.25; Stainless steel frying pan, 12" with glass lid...; Spatula...',
        ),
        (orders.build_splits, "(2 items)"),
    ],
)
def test_memo_formats(spark, inputs, query, memo):
    assert query(spark, inputs).where("order_id = 'B'").first().memo == memo


def test_list_memo_supports_milliunits(spark, inputs):
    summary_df = memos.summarize_items(
        Tables(spark, inputs).lines.where("order_id = 'F'")
    )
    assert (
        memos.memo_list(summary_df, "milliunits").first().memo
        == "(2): [-20000, -4500] -- ['Lamp...', 'Bulb...']"
    )


def test_item_combinations_can_span_orders(spark, inputs):
    items_df = combinations.find_combinations(
        spark, inputs, Rules(target_amount=-12500, deep_set_size=3)
    )
    expected = [("1", "USB cable"), ("6", "Tea"), ("4,8", "Notebook"), ("4,8", "Bulb")]
    assert_same_rows(items_df.select("line_ids", "title"), expected)


def test_memo_job_writes_full_transactions(run_job):
    report = run_job("reconcile_memos")
    updates = get_updates_by_id(report)
    assert report["loaded"] == {"lines": 10, "shipments": 9, "transactions": 10}
    assert (
        report["updated_transactions"],
        report["preview"]["rows"],
        report["held"]["rows"],
    ) == (7, 7, 1)
    assert "two orders" not in updates
    assert (updates["no order"]["memo"], updates["no order"]["flag_color"]) == (
        "No match found",
        "red",
    )
    assert updates["odd cents"] == {
        "id": "odd cents",
        "date": "2021-03-13",
        "amount": -2010,
        "payee_name": "Web Shop",
        "account_name": "SHOP Card",
        "category_id": None,
        "category_name": "Uncategorized",
        "memo": "Pencil...",
        "approved": False,
        "flag_color": None,
        "transfer_transaction_id": None,
        "subtransactions": [],
    }
    assert get_updates_by_id(run_job("reconcile_memos")) == updates


def test_split_job_writes_partial_updates(run_job):
    updates = get_updates_by_id(run_job("reconcile_splits"))
    splits = [
        {"amount": -8000, "memo": "Notebook"},
        {"amount": -4990, "memo": "Fees Promotions Coupons"},
    ]
    assert "two orders" not in updates
    assert updates["six days"] == {
        "id": "six days",
        "memo": "(2 items)",
        "subtransactions": splits,
        "flag_color": None,
    }
    assert updates["odd cents"] == {
        "id": "odd cents",
        "memo": "Pencil",
        "subtransactions": [],
        "flag_color": None,
    }
    assert updates["no order"] == {
        "id": "no order",
        "memo": None,
        "subtransactions": [],
        "flag_color": "red",
    }
    assert updates["no lines"]["memo"] == "Fees Promotions Coupons"


def test_matched_only_job_preserves_flags_and_clears_stale_updates(run_job):
    updates = get_updates_by_id(run_job("reconcile_matched_only"))
    assert sorted(updates) == ["five days", "odd cents", "one parcel", "six days"]
    assert (updates["odd cents"]["memo"], updates["odd cents"]["flag_color"]) == (
        "Pencil...",
        "blue",
    )
    cleared_output = run_job("reconcile_matched_only", "--account-pattern=OTHER")[
        "updates"
    ]
    assert cleared_output["rows"] == 0 and cleared_output["path"]


def test_date_band_job_writes_all_rows_with_explicit_nulls(run_job, tmp_path):
    report = run_job("reconcile_date_band", "--band-days=15")
    rows = [
        json.loads(text)
        for part in tmp_path.glob("matches/part-*")
        for text in part.read_text().splitlines()
    ]
    assert len(rows) == 10 and all(row["category_name"] is None for row in rows)
    assert len(get_updates_by_id(report)) == 8 and report["held"]["rows"] == 1


def test_dry_run_returns_rows_and_writes_nothing(run_job, tmp_path):
    report = run_job("reconcile_splits", "--dry-run")
    assert report["updated_transactions"] == 7 and len(report["first_rows"]) == 11
    assert not list(tmp_path.iterdir())


def test_job_writes_nothing_without_eligible_charges(run_job, tmp_path):
    assert (
        run_job("reconcile_memos", "--account-pattern=OTHER")["updated_transactions"]
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_search_job_reads_rules_from_cli_options(run_job):
    report = run_job("guess_charge_items", "--as-of=2021-04-20", "--max-set-size=1")
    assert (report["suggestions"]["rows"], report["unexplained"]["rows"]) == (4, 5)


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("--orders={}/orders.csv", "No path is given for item_report"),
        (
            "--items={}/orders.csv",
            "has the columns order_id, order_date, title, item_total",
        ),
        ("--pool-size=99", "pool_size must be"),
    ],
)
def test_invalid_options_exit_with_error_message(
    spark, downloads, capsys, option, complaint
):
    with pytest.raises(SystemExit):
        main(["query", "memo_list", option.format(downloads)])
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_and_has_a_query(capsys):
    main(["list"])
    listed_entries = {
        text.partition(":")[0] for text in capsys.readouterr().out.splitlines()
    }
    assert {
        f"{kind} {name}" for name in JOBS for kind in ("job", "query")
    } <= listed_entries
