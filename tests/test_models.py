"""Tests for model accuracy on a time-based holdout, label leakage and empty training sets."""

from dataclasses import replace
from datetime import datetime

import pytest

from chargetrace.cli import JOBS
from chargetrace.errors import InputError
from chargetrace.jobs.run import Run
from chargetrace.plans import predictions
from chargetrace.plans.catalog import QUERIES, collect_public_functions
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.sources.tables import Inputs, Tables
from tests.support import (
    assert_same_rows,
    make_charge,
    read_confirmed_orders,
    june,
    append_rows,
    line,
    make_shipment,
    sql_rows,
    read_input_rows,
    write_tables,
)

# The edge-case tables in the `awkward` fixture are dated around June, so the train/test cutoff falls there.
RULES = Rules(learn_before=june(8))


def compute_accuracy(predicted: dict, labels: dict) -> float:
    labelled_keys = [
        key
        for key in predicted
        if labels.get(key) not in (None, "Uncategorized", "Split")
    ]
    assert len(labelled_keys) >= 400
    return sum(predicted[key] == labels[key] for key in labelled_keys) / len(
        labelled_keys
    )


@pytest.fixture
def learn(spark, tmp_path):
    def run_job(name, folder, rules=DEFAULT_RULES, **options):
        job_run = Run(Tables(spark, folder), str(tmp_path / "output"), rules, **options)
        return JOBS[name](job_run).collect(), job_run.report

    return run_job


def test_item_category_model_meets_accuracy_threshold(learn, data_dir):
    folder = data_dir / "sf0.01"
    rows, report = learn("predict_item_category", folder)
    lines = sql_rows(folder, "lines")
    labelled_lines = [row for row in lines if row["category"] and row["order_date"]]
    train_ids = [
        row["line_id"]
        for row in labelled_lines
        if row["order_date"] < DEFAULT_RULES.learn_before
    ]
    labels = {row["line_id"]: row["category"] for row in lines}
    assert sorted([row.line_id for row in rows] + train_ids) == sorted(labels)
    accuracy = compute_accuracy(
        {row.line_id: row.predicted_category for row in rows}, labels
    )
    assert report["quality"]["accuracy"] == pytest.approx(accuracy) and accuracy >= 0.7


def test_charge_category_model_meets_accuracy_threshold(learn, data_dir):
    folder = data_dir / "sf0.01"
    rows, report = learn("predict_charge_category", folder)
    holdout_rows = [
        row
        for row in sql_rows(folder, "shop")
        if row["txn_date"] >= DEFAULT_RULES.learn_before
    ]
    labels = {
        row["txn_id"]: row["category_name"]
        for row in holdout_rows
        if row["transfer_transaction_id"] is None
    }
    assert sorted(row.txn_id for row in rows) == sorted(labels)
    accuracy = compute_accuracy(
        {row.txn_id: row.predicted_category for row in rows}, labels
    )
    assert report["quality"]["accuracy"] == pytest.approx(accuracy) and accuracy >= 0.55


def test_charge_lag_model_beats_median_baseline(learn, data_dir):
    quality = learn("predict_charge_lag", data_dir / "sf0.1")[1]["quality"]
    assert quality["known"] >= 150 and quality["error"] <= 0.8 * quality["median_error"]


def test_match_ranking_agrees_with_confirmed_orders(learn, data_dir):
    rows, report = learn("rank_match_candidates", data_dir / "sf0.1")
    agreement = compute_accuracy(
        {row.txn_id: row.order_id for row in rows},
        read_confirmed_orders(data_dir / "sf0.1"),
    )
    assert (
        report["quality"]["agreement"] == pytest.approx(agreement) and agreement >= 0.62
    )


@pytest.mark.parametrize(
    ("name", "table", "change"),
    [
        (
            "predict_charge_category",
            "ledger_txns",
            {"category_name": "Leak", "category_id": None},
        ),
        ("rank_match_candidates", "confirmed_matches", {"order_id": "W10"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, name, table, change
):
    holdout_ids = {
        row["txn_id"]
        for row in read_input_rows(awkward, "ledger_txns")
        if row["txn_date"] >= RULES.learn_before
    }
    append_rows(
        tmp_path,
        table,
        [
            row | change if row["txn_id"] in holdout_ids else row
            for row in read_input_rows(awkward, table)
        ],
    )
    modified_inputs = Inputs(str(awkward), {table: Inputs(str(tmp_path)).path(table)})
    assert_same_rows(
        *(
            round_floats(QUERIES[name](spark, source, RULES).collect())
            for source in (modified_inputs, awkward)
        )
    )


def round_floats(rows):
    return [
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.mark.parametrize("name", collect_public_functions(predictions))
def test_saved_model_reproduces_predictions(learn, awkward, name):
    original_rows, report = learn(name, awkward, RULES)
    assert original_rows
    assert_same_rows(
        round_floats(learn(name, awkward, RULES, saved_model=report["model"])[0]),
        round_floats(original_rows),
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        item_report=[line(1, "A", june(1), -1000)],
        order_report=[
            make_shipment(1, "A", june(1), -1000),
            make_shipment(2, "B", june(9), -1000, shipment_date="6/11/21"),
        ],
        ledger_txns=[make_charge("t", june(12), -1000)],
    )
    assert_same_rows(
        predictions.predict_item_category(spark, folder), [(1, 1, None, None)]
    )
    assert_same_rows(
        predictions.predict_charge_category(spark, folder), [(1, "t", None, None)]
    )
    assert_same_rows(
        predictions.predict_charge_lag(spark, folder),
        [(1, "A", june(1), 0.0), (1, "B", june(9), 2.0)],
    )
    assert predictions.rank_match_candidates(spark, folder).first().order_id == "B"


def test_item_category_model_trains_on_single_example_with_null_title(spark, tmp_path):
    example = line(1, "A", june(-99), -1, category="", title=None)
    lines = [example, line(2, "A", None, -1), line(3, None, None, -1, title="")]
    result = predictions.predict_item_category(
        spark, write_tables(tmp_path, item_report=lines)
    )
    assert_same_rows(result, [(2, 1, "", 1.0), (3, 1, "", 1.0)])


def test_anomalous_charges_rank_first_for_review(spark, tmp_path):
    purchases = [(i, june(1 - i), -15_000 - 200 * i) for i in range(70)]
    shipments = [make_shipment(i, f"W{i}", day, amount) for i, day, amount in purchases]
    baseline = [
        make_charge(f"usual{i}", day, amount, approved=True)
        for i, day, amount in purchases
    ]
    subscriptions = [
        make_charge(
            f"club{n}", june(-30 * n), -7990, payee_name="Audio Club", approved=True
        )
        for n in range(1, 20)
    ]
    pending = [
        make_charge("matched", june(2), -15_000),
        make_charge("huge", june(20), -2_400_000),
        make_charge("stranger", june(20), -21_110, payee_name="Unknown Trader"),
        make_charge("ordinary", june(20), -19_990),
        make_charge("subscription", june(20), -7990, payee_name="AUDIO CLUB"),
        make_charge("late", june(20), -15_200),
    ]
    folder = write_tables(
        tmp_path, order_report=shipments, ledger_txns=baseline + subscriptions + pending
    )
    ranked = predictions.unusual_charges(spark, folder).orderBy("review_rank").collect()
    assert [row.txn_id for row in ranked] == [
        "huge",
        "stranger",
        "ordinary",
        "subscription",
        "late",
    ]
    assert [row.main_reason for row in ranked[:3]] == [
        "large_amount",
        "rare_payee",
        "new_amount",
    ]


def test_repeating_unapproved_charge_does_not_lower_suspicion_score(learn, tmp_path):
    baseline = [
        make_charge(f"usual{n}", june(-n), -15_000 - n, approved=True)
        for n in range(20)
    ]
    repeated = [
        make_charge(
            f"repeated{n}", june(1 - 35 * n), -21_111, payee_name="Unknown Trader"
        )
        for n in range(3)
    ]
    controls = [
        make_charge("single", june(1), -21_110, payee_name="Other Trader"),
        make_charge("ordinary", june(1), -15_000),
    ]
    review_rows = [
        ("repeated0", False, 1),
        ("repeated0", True, 2),
        ("single", True, 1),
        ("single", False, 1),
    ]
    reviews = [
        {
            "txn_id": txn_id,
            "owner_id": 1,
            "disputed": disputed,
            "reviewed_at": datetime(2021, 7, day),
        }
        for txn_id, disputed, day in [
            *review_rows,
            ("ordinary", False, 1),
            ("unknown", True, 1),
        ]
    ]
    shipments = [
        make_shipment(n, "A", june(-200), -10_000 - 2000 * n) for n in range(9)
    ]
    tables = {
        "order_report": shipments,
        "ledger_txns": baseline + repeated + controls,
        "charge_reviews": reviews,
    }
    ranked, report = learn(
        "unusual_charges", write_tables(tmp_path / "input", **tables), RULES
    )
    scores = {row.txn_id: row.suspicion for row in ranked}
    assert scores["repeated0"] >= scores["single"] > scores["ordinary"]
    assert report["quality"] == {"disputed": 2, "accepted": 1, "auc": 1.0}


def test_exceeding_max_categories_raises_input_error(spark, awkward):
    with pytest.raises(InputError, match="max_categories"):
        predictions.predict_item_category(
            spark, awkward, replace(RULES, max_categories=2)
        )
