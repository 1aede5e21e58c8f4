"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest

from chargetrace.incremental.intake import loaded_before
from chargetrace.incremental.summaries import refresh_monthly_sketches
from chargetrace.operators.sketches import QUANTILES, distinct_estimates
from chargetrace.plans import spending
from chargetrace.sources.tables import Tables
from tests.support import sql_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, data_dir):
    return awkward if request.param == "awkward" else data_dir / "sf0.1"


def group_by_period(rows, date_col):
    rows_by_period = defaultdict(list)
    for row in rows:
        if row[date_col]:
            rows_by_period["all"].append(row)
            rows_by_period[row[date_col].isoformat()[:7]].append(row)
    return rows_by_period


def assert_distinct_counts(estimates_df, folder):
    rows_by_period = group_by_period(sql_rows(folder, "lines"), "order_date")
    for estimate in estimates_df.collect():
        lines = rows_by_period.pop(estimate.period_name)
        exact = [
            len({row["owner_id"] for row in lines}),
            len(
                {
                    (row["owner_id"], row["order_id"])
                    for row in lines
                    if row["order_id"] is not None
                }
            ),
            len({row["title"] for row in lines} - {None}),
        ]
        assert estimate.line_count == len(lines)
        assert [
            estimate.owner_count,
            estimate.order_count,
            estimate.title_count,
        ] == pytest.approx(exact, 0.05, 2)
    assert not rows_by_period


def test_approx_quantiles_are_within_error_bounds(spark, folder):
    outflows = [
        row
        for row in sql_rows(folder, "shop")
        if row["amount"] < 0 and not row["transfer_transaction_id"]
    ]
    rows_by_period = group_by_period(outflows, "txn_date")
    for estimate in spending.approx_charge_quantiles(spark, folder).collect():
        amounts = sorted(
            -row["amount"] for row in rows_by_period.pop(estimate.period_name)
        )
        assert estimate.charge_count == len(amounts)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, estimate[name])
            max_rank = bisect_right(amounts, estimate[name])
            assert (
                min_rank < max_rank
                and min_rank / len(amounts) - 0.005
                <= quantile
                <= max_rank / len(amounts) + 0.005
            )
    assert not rows_by_period


def test_approx_distinct_counts_are_within_error_bounds(spark, folder):
    assert_distinct_counts(spending.approx_distinct_orders(spark, folder), folder)


def test_incremental_sketch_refresh_is_idempotent(spark, awkward, tmp_path):
    lines_df = Tables(spark, awkward).lines
    for loaded_df in (
        lines_df.where(loaded_before(datetime(2021, 6, 1))),
        lines_df,
        lines_df,
    ):
        sketches_df = refresh_monthly_sketches(str(tmp_path), loaded_df)
    assert_distinct_counts(distinct_estimates(sketches_df), awkward)
