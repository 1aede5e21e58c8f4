"""Test dispute signals against hand-computed values, along with model predictions and review worklist ranking."""

from datetime import datetime

import numpy as np
import pytest

from chargetrace.learning import tasks
from chargetrace.learning.disputes import (
    SIGNALS,
    WEIGHT_VARIANCE,
    DisputeModel,
    compute_charge_signals,
    fit_logistic_regression,
)
from chargetrace.plans.predictions import predict_disputes, review_worklist
from chargetrace.rules import DEFAULT_RULES
from chargetrace.sources.tables import Tables
from tests.support import (
    make_charge,
    june,
    make_shipment,
    read_input_rows,
    write_tables,
)


def make_review(txn_id, disputed, day=1):
    return {
        "txn_id": txn_id,
        "owner_id": 1,
        "disputed": disputed,
        "reviewed_at": datetime(2021, 7, day),
    }


def test_computes_charge_signals(spark, tmp_path):
    prices = [-1000, -1001, -1002, -1002, -1003]
    shipments = [
        make_shipment(n, f"W{n}", june(1), price) for n, price in enumerate(prices)
    ]
    duplicate_signals = {"charged_twice": 1}
    unknown_payee_signals = {"no_order": 1, "strange_payee": 1}
    cases = [
        (make_charge("plain", june(2), -1000), {}),
        *(
            (make_charge(f"doubled{day}", june(day), -1001), duplicate_signals)
            for day in (2, 7)
        ),
        *((make_charge(f"bought twice{n}", june(2), -1002), {}) for n in range(2)),
        *((make_charge(f"apart{day}", june(day), -1003), {}) for day in (2, 8)),
        (make_charge("no order", june(2), -1004, payee_name=None), {"no_order": 1}),
        (
            make_charge("stranger", june(2), -1005, payee_name="Unknown Trader"),
            unknown_payee_signals,
        ),
        *(
            (
                make_charge(f"{n}", june(n), -999, payee_name="Club", approved=True),
                {"subscription": 1},
            )
            for n in (0, 9, 18)
        ),
    ]
    for owner_id, factor, expected_signal in [(2, 4, 0.25), (3, 10**9, 1)]:
        fields = {"owner_id": owner_id, "payee_name": None}
        cases += [
            (make_charge(f"small{owner_id}", june(2), -1, **fields), {"no_order": 1})
        ]
        cases += [
            (
                make_charge(f"large{owner_id}", june(2), -factor, **fields),
                {"no_order": 1, "large_amount": expected_signal},
            )
        ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, order_report=shipments, ledger_txns=[row for row, _ in cases]
        ),
    )
    rows = compute_charge_signals(
        tables.ledger, tables.shipments, DEFAULT_RULES
    ).collect()
    actual = {
        row.txn_id: {name: row[name] for name in SIGNALS if row[name] != 0}
        for row in rows
    }
    assert len(rows) == len(cases) and actual == {
        row["txn_id"]: signals for row, signals in cases
    }


@pytest.mark.parametrize(
    "hits",
    [[10, 500, 900], [0, 1000, 1000], [0, 0, 0]],
    ids=["mixed", "separable", "none"],
)
def test_logistic_regression_converges_to_optimum(hits):
    features = np.array([[1, 0], [1, 0.5], [1, 1]])
    trials = np.full(3, 1000.0)
    weights = fit_logistic_regression(features, trials, np.array(hits, float))
    gradient = (
        hits - trials / (1 + np.exp(-features @ weights))
    ) @ features - weights / WEIGHT_VARIANCE
    assert gradient == pytest.approx([0, 0], abs=1e-4)


def test_model_learns_per_owner_dispute_patterns(spark):
    dispute_reasons = {1: "no_order", 2: "charged_twice"}

    def make_examples(owners, copies):
        rows = [
            (
                owner,
                signal,
                june(1),
                -1,
                *(float(name == signal) for name in SIGNALS),
                signal == dispute_reasons.get(owner),
            )
            for owner in owners
            for signal in [*dispute_reasons.values(), "plain"] * copies
        ]
        return spark.createDataFrame(
            rows, ["owner_id", "txn_id", "txn_date", "amount", *SIGNALS, "disputed"]
        )

    rows = (
        DisputeModel.fit(make_examples([1, 2], 10))
        .predict(make_examples([1, 2, 3], 1))
        .collect()
    )
    probs = {(row.owner_id, row.txn_id): row.dispute_chance for row in rows}
    assert (
        probs[1, "no_order"]
        > probs[3, "no_order"]
        > probs[2, "no_order"]
        > probs[3, "plain"]
    )
    assert probs[2, "charged_twice"] == pytest.approx(probs[1, "no_order"])
    assert all(
        row.main_reason == (None if row.txn_id == "plain" else row.txn_id)
        for row in rows
    )


def test_held_out_disputes_rank_above_accepted_charges(spark, data_dir):
    result = tasks.dispute_chances(Tables(spark, data_dir / "sf0.1"), DEFAULT_RULES)
    reviews = read_input_rows(data_dir / "sf0.1", "charge_reviews")
    reviews.sort(key=lambda row: (row["reviewed_at"], row["disputed"]))
    labels = {row["txn_id"]: row["disputed"] for row in reviews}
    rows = result.predictions.collect()
    disputed_probs, accepted_probs = (
        [row.dispute_chance for row in rows if labels.get(row.txn_id) is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(disputed_probs, accepted_probs)).mean() + 1) / 2
    assert (
        len(disputed_probs) >= 100
        and auc >= 0.75
        and result.quality.first().auc == pytest.approx(auc, abs=0.005)
    )
    assert sum(disputed_probs) + sum(accepted_probs) == pytest.approx(
        len(disputed_probs), rel=0.25
    )


def test_reviews_of_scored_charges_do_not_leak_into_training(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        ledger_txns=[make_charge("t", june(1), -1000)],
        charge_reviews=[make_review("t", True)],
    )
    assert [
        (row.dispute_chance, row.main_reason)
        for row in predict_disputes(spark, input_dir).collect()
    ] == [(0.5, None)]


def test_worklist_ranks_pending_transactions_by_dispute_probability(spark, tmp_path):
    shipments = [make_shipment(n, f"W{n}", june(1), -1000 - n) for n in range(12)]
    ledger = [make_charge(f"t{n}", june(2), -1000 - n) for n in range(18)]
    reviews = [make_review(f"t{n}", n >= 12, day=2) for n in range(2, 17)] + [
        make_review(f"t{n}", n < 12) for n in range(2, 17)
    ]
    ledger += [
        make_charge("rent", june(-10), -900_000, account_name="Checking"),
        make_charge("refund", june(2), 500),
    ]
    ledger += [
        make_charge("old", june(-11), -1100),
        make_charge("done", june(2), -1101, approved=True),
    ]
    input_dir = write_tables(
        tmp_path, order_report=shipments, ledger_txns=ledger, charge_reviews=reviews
    )
    rows = review_worklist(spark, input_dir).orderBy("review_rank").collect()
    assert [(row.review_rank, row.txn_id) for row in rows] == list(
        enumerate(["t17", "t1", "t0", "rent", "refund"], 1)
    )
    assert (
        rows[0].main_reason == "no_order"
        and rows[0].dispute_chance > 0.5 > rows[1].dispute_chance
    )
    assert rows[3].dispute_chance is None and rows[3].spent == 900
