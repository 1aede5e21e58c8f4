"""Test that the alert stream reads each input row once and retains only pending deadlines between batches."""

from datetime import timedelta

from pyspark.sql.streaming import DataStreamWriter

from chargetrace.rules import DEFAULT_RULES
from chargetrace.sources.tables import Inputs
from chargetrace.streaming.alerts import read_current_alerts, raise_unmatched_alerts
from chargetrace.streaming.feeds import Feeds
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_charge,
    june,
    append_rows,
    make_shipment,
)


def days_after_load(days):
    return LOADED_AT + timedelta(days=days)


def read_alerts(spark, folder):
    raise_unmatched_alerts(
        Feeds(spark, Inputs(str(folder)), partitions=2),
        f"{folder}/output",
        DEFAULT_RULES,
    )
    return read_current_alerts(spark, f"{folder}/output")


def test_reads_batch_once_and_logs_only_pending_deadlines(spark, tmp_path, monkeypatch):
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    append_rows(
        tmp_path,
        "ledger_txns",
        [
            make_charge("due", june(1), -5),
            make_charge("waiting", june(1), -6, loaded_at=days_after_load(1)),
        ],
    )
    append_rows(
        tmp_path,
        "order_report",
        [make_shipment(1, "A", june(1), -9, loaded_at=days_after_load(8))],
    )
    assert_same_rows(read_alerts(spark, tmp_path).select("txn_id"), [("due",)])
    assert sum(progress.numInputRows for progress in queries[0].recentProgress) == 3
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/deadlines").select("txn_id"),
        [("waiting",)],
    )


def test_emits_each_alert_once_despite_nulls_and_duplicate_rows(spark, tmp_path):
    charges = [
        *[make_charge("copied", june(1), -1)] * 2,
        make_charge("in time", june(1), -2),
        make_charge("waiting", june(1), -3, loaded_at=days_after_load(1)),
        make_charge("no amount", june(1), None),
        make_charge("no owner", june(1), -2, owner_id=None),
        make_charge("no day", None, -4),
        make_charge("no load time", june(1), -4, loaded_at=None),
    ]
    append_rows(tmp_path, "ledger_txns", charges)
    append_rows(
        tmp_path,
        "order_report",
        [
            make_shipment(1, None, june(6), -2),
            make_shipment(2, "B", None, -1, loaded_at=days_after_load(8)),
        ],
    )
    read_alerts(spark, tmp_path)
    append_rows(
        tmp_path, "ledger_txns", [charges[0], make_charge("late, in time", june(1), -2)]
    )
    append_rows(
        tmp_path,
        "order_report",
        [make_shipment(3, "C", june(1), -1, loaded_at=days_after_load(9))] * 2,
    )
    assert_same_rows(
        read_alerts(spark, tmp_path).select("txn_id", "alert_state", "resolved_at"),
        [
            ("copied", "resolved", days_after_load(9)),
            *((name, "open", None) for name in ("waiting", "no amount", "no owner")),
        ],
    )
