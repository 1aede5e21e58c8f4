"""Tests that query plans stay distributed on large inputs with a skewed key."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargetrace.operators import kernels
from chargetrace.operators.components import label_components
from chargetrace.operators.skew import GROUP_LIMIT_SETTING, OrderedGroups, skew_join
from chargetrace.plans.catalog import QUERIES
from chargetrace.rules import Rules
from chargetrace.session import settings, get_checkpoint_dir
from chargetrace.sources.tables import Inputs
from chargetrace.streaming.feeds import Feeds
from chargetrace.streaming.matching import read_band_matches, emit_band_matches
from tests.support import (
    assert_same_rows,
    make_charge,
    june,
    append_rows,
    line,
    make_shipment,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_LIMITS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10KB",
}
FORCE_HOT_GROUPS = {
    GROUP_LIMIT_SETTING: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(STRING(id), 256) AS load"
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        counts_df = facts_df.groupBy("key").count()
        joined_df = skew_join(facts_df, counts_df, ["key"], "left").withColumnRenamed(
            "count", "size"
        )
        aggregated_df = (
            skew_join(joined_df, counts_df, ["key"])
            .groupBy("key", "size")
            .agg(F.max("load"))
        )
        assert max(row.size for row in aggregated_df.collect()) == 20_000
        assert (
            len(
                re.findall(r"skew=true\) \w+ \(", get_query_plan(aggregated_df, capsys))
            )
            == 2
        )


def test_ordered_groups_split_into_blocks_match_native_window(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 7, 3) AS key",
        "xxhash64(id) AS at",
        "IF(id % 700 = 1, id, NULL) AS value",
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    with settings(spark, FORCE_HOT_GROUPS):
        groups = OrderedGroups.of(df, ["key"], ["at"])
        assert_same_rows(
            groups.number("n")
            .previous("p", F.col("value"))
            .following("f", F.col("value"))
            .rows,
            expected_df,
        )


def test_payload_batches_contain_consecutive_updates(spark, awkward):
    with settings(spark, FORCE_HOT_GROUPS):
        batches = QUERIES["build_payloads"](
            spark, awkward, Rules(payload_size=4)
        ).where("owner_id = 1")
        batches = batches.orderBy("batch_no").collect()
    assert [batch.batch_no for batch in batches] == list(
        range(1, len(batches) + 1)
    ) and len(batches) > 3
    assert all(
        prev.txn_count == 4 and prev.last_txn_id < curr.first_txn_id
        for prev, curr in zip(batches, batches[1:])
    )


def test_long_chain_forms_one_connected_component(spark):
    nodes_df = spark.range(400)
    edges_df = nodes_df.where("id NOT IN (299, 398, 399)").selectExpr(
        "id AS a", "id + 1 AS b"
    )
    sizes_df = (
        label_components(nodes_df, "id", edges_df)
        .groupBy("component")
        .agg(F.min("id"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(sizes_df, [(0, 300), (300, 99), (399, 1)])


COPIES = 60_000


@pytest.fixture(scope="module")
def copies(tmp_path_factory):
    """Write enough charges and shipments with the same join key that a Cartesian product would not finish."""
    return write_tables(
        tmp_path_factory.mktemp("copies"),
        item_report=[line(n, f"W{n}", june(1), -1000) for n in range(COPIES)],
        order_report=[make_shipment(n, f"W{n}", june(1), -1000) for n in range(COPIES)],
        ledger_txns=[make_charge(f"t{n}", june(2), -1000) for n in range(COPIES)],
    )


@pytest.mark.parametrize(
    ("name", "figure"),
    [
        ("run_counts", "min(held_count)"),
        ("itemised_spend", "min(charge_count)"),
        ("reconcile_cascade", "min(candidate_count)"),
        ("match_nearest_date", "min(candidate_count)"),
        ("rank_match_candidates", "min(candidate_count)"),
        ("assign_one_to_one", "count(DISTINCT shipment_id)"),
        ("best_joint_explanation", "count(DISTINCT line_id)"),
        ("maximum_matching", "min(max_pairs)"),
        ("match_components", "min(shipment_count)"),
        ("date_band_sweep", "sqrt(max(pair_count))"),
    ],
)
def test_duplicate_keys_do_not_cause_join_explosion(spark, copies, name, figure):
    assert QUERIES[name](spark, copies).selectExpr(figure).first()[0] == COPIES


@pytest.mark.parametrize(
    "name", ["reconcile_memos", "reconcile_splits", "reconcile_date_band"]
)
def test_matches_for_one_charge_are_distributed_across_tasks(
    spark, copies, tmp_path, name
):
    single_charge_dir = write_tables(
        tmp_path, ledger_txns=[make_charge("t", june(2), -1000)]
    )
    inputs = Inputs(
        str(copies), {"ledger_txns": Inputs(str(single_charge_dir)).path("ledger_txns")}
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        rows = (
            QUERIES[name](spark, inputs)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    rows_per_task = Counter(row.task for row in rows)
    assert rows_per_task.total() == COPIES and max(rows_per_task.values()) < COPIES / 2


def test_streaming_matches_for_one_charge_are_distributed_across_tasks(spark, tmp_path):
    inputs = Inputs(
        str(write_tables(tmp_path, ledger_txns=[make_charge("t", june(2), -1000)]))
    )
    for shard in range(8):
        append_rows(
            tmp_path,
            "order_report",
            [
                make_shipment(n, f"W{n}", june(1), -1000)
                for n in range(shard, COPIES, 8)
            ],
        )
    with settings(
        spark, SMALL_SKEW_LIMITS | {"spark.sql.files.maxPartitionBytes": "512KB"}
    ):
        emit_band_matches(Feeds(spark, inputs), str(tmp_path), Rules())
    rows_per_file = Counter(
        file
        for (file,) in read_band_matches(spark, tmp_path)
        .select(F.input_file_name())
        .collect()
    )
    assert rows_per_file.total() == COPIES and max(rows_per_file.values()) < COPIES / 2


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_memos",
        "reconcile_splits",
        "reconcile_date_band",
        "guess_charge_items",
    ],
)
def test_main_plans_shuffle_on_keys_and_avoid_python_udfs(spark, awkward, capsys, name):
    with settings(spark, NO_BROADCAST):
        plan = get_query_plan(QUERIES[name](spark, awkward), capsys)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan)
    assert re.search(
        r"PushedFilters: .*(Not\(EqualTo\(approved,true|EqualNullSafe\(category_name)",
        plan,
    )
    assert not re.search("ReadSchema: .*(subtotal|subtransactions|loaded_at)", plan)


def test_recent_items_applies_window_group_limit_before_shuffle(spark, awkward, capsys):
    assert re.search(
        r"row_number\(\), 30, Partial",
        get_query_plan(QUERIES["recent_items"](spark, awkward), capsys),
    )


@pytest.mark.parametrize(
    ("name", "kernel"),
    [
        ("assign_one_to_one", "pair_closest_first"),
        ("best_joint_explanation", "share_stock"),
    ],
)
def test_charges_without_conflicts_skip_python_kernels(
    spark, tmp_path, monkeypatch, name, kernel
):
    monkeypatch.setattr(kernels, kernel, lambda *_: 1 / 0)
    input_dir = write_tables(
        tmp_path,
        item_report=[line(day, f"W{day}", june(day), -1000) for day in (1, 5)],
        order_report=[
            make_shipment(day, f"W{day}", june(day), -1000) for day in (1, 5)
        ],
        ledger_txns=[
            make_charge("t", june(6), -1000),
            make_charge("u", june(6), -7),
            make_charge("v", june(6), -7),
        ],
    )
    assert_same_rows(
        QUERIES[name](spark, input_dir).select("txn_id", "order_id"),
        [("t", "W5"), ("u", None), ("v", None)],
    )


def test_summarize_items_avoids_collect_list(spark, awkward, capsys):
    assert "collect_list" not in get_query_plan(
        QUERIES["summarize_items"](spark, awkward), capsys
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
