"""Charges for two shipments, for an owner who has many of both."""

from random import Random

import pytest
from chargetrace.plans.combinations import combined_charges
from chargetrace.session import settings
from tests.support import (
    make_charge,
    june,
    make_shipment,
    measure_shuffle_bytes,
    write_tables,
)


def test_shipments_are_not_reshuffled_per_amount_range(spark, tmp_path):
    randrange = Random(1).randrange
    input_dir = write_tables(
        tmp_path,
        order_report=[
            make_shipment(n, f"W{n}", june(n % 10), -1000 * randrange(1, 5000))
            for n in range(2000)
        ],
        ledger_txns=[
            make_charge(f"t{n}", june(n % 10), -1000 * randrange(1, 9000) - 500)
            for n in range(2000)
        ],
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: combined_charges(spark, input_dir).collect()
        )
        < 2000 * 1000
    )
