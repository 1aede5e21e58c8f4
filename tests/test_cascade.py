"""Check that the reconciliation cascade shuffles only candidate rows and that pruning preserves its results."""

from random import Random

from chargetrace.plans.reconcile import reconcile_cascade
from chargetrace.session import settings
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    line,
    make_shipment,
    measure_shuffle_bytes,
    write_tables,
)


def test_unmatched_orders_are_not_shuffled_repeatedly(spark, tmp_path):
    # Use random order IDs long enough to dominate the shuffle size.
    random_bytes, id_bytes = Random(1).randbytes, 500
    orders = list(enumerate(random_bytes(id_bytes // 2).hex() for _ in range(2000)))
    write_tables(
        tmp_path,
        item_report=[line(n, order_id, june(-n), -10 - n) for n, order_id in orders],
        order_report=[
            make_shipment(n, order_id, june(-n), -10 - n) for n, order_id in orders
        ],
        ledger_txns=[make_charge("t", june(1), -5)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: reconcile_cascade(spark, tmp_path).collect()
        )
    assert shuffle_bytes < 5 * len(orders) * id_bytes


def test_match_methods_respect_bounds_with_nulls_and_duplicate_charges(spark, tmp_path):
    write_tables(
        tmp_path,
        item_report=[
            line(1, "whole", june(-40), -300),
            line(2, None, june(6), -41),
            line(3, "B", june(20), -50),
            line(4, "B", june(5), -1000),
            line(5, "B", june(21), -2000),
            line(6, "B", None, -91),
            line(7, "B", june(20), None),
            line(8, "B", june(20), -91, owner_id=None),
        ],
        order_report=[
            make_shipment(1, "near", june(15), -100),
            make_shipment(2, "undated", None, -200),
            make_shipment(3, "whole", june(-40), None),
            make_shipment(4, "far", june(14), -100),
            make_shipment(5, "no owner", june(20), -100, owner_id=None),
        ],
        ledger_txns=[
            make_charge("band", june(20), -100),
            make_charge("amount", june(20), -200),
            make_charge("order", june(20), -300),
            make_charge("set", june(20), -91),
            make_charge("too old", june(20), -1000),
            make_charge("too new", june(20), -2000),
            make_charge("no day", None, -100),
            make_charge("no amount", june(20), None),
            make_charge("no owner", june(20), -100, owner_id=None),
            make_charge(None, june(20), -91),
            *[make_charge("copied", june(20), -100)] * 2,
            *(make_charge("reused", june(20), amount) for amount in (-100, -50)),
        ],
    )
    assert_same_rows(
        reconcile_cascade(spark, tmp_path).drop("owner_id", "amount"),
        [
            ("band", "date_band", 1, "near", None),
            ("amount", "amount", 1, "undated", None),
            ("order", "whole_order", 1, "whole", None),
            ("set", "combination", 1, None, "2,3"),
            ("too old", "none", 0, None, None),
            ("too new", "none", 0, None, None),
            ("no day", "amount", 2, None, None),
            ("no amount", "none", 0, None, None),
            ("no owner", "none", 0, None, None),
            (None, "none", 0, None, None),
            ("copied", "date_band", 2, None, None),
            ("reused", "date_band", 1, "near", "3"),
            ("reused", "combination", 1, None, "3"),
        ],
    )
