"""Tests for snapshot tables, batch tables and the updates outbox."""

from unittest.mock import patch

import pytest

from chargetrace.errors import InputError
from chargetrace.sources.folders import Folder
from chargetrace.sources.payloads import write_updates
from chargetrace.sources.store import BatchTable, Snapshot
from tests.support import assert_same_rows, run_with_interruptions


def rows(spark, values: str):
    return spark.sql(
        f"SELECT INT(key) AS key, STRING(value) AS value FROM VALUES {values} AS given(key, value)"
    )


def test_upsert_updates_and_inserts_by_key_and_writes_plain_parquet(spark, tmp_path):
    table = Snapshot(spark, tmp_path / "table")
    table.upsert(rows(spark, "(1, 'kept'), (2, 'old'), (NULL, 'old')"), ["key"])
    table.upsert(rows(spark, "(2, 'new'), (3, 'added'), (NULL, NULL)"), ["key"])
    table.upsert(rows(spark, "(1, 'earlier'), (3, 'later')"), ["key"], "value")
    assert_same_rows(
        spark.read.parquet(table.path),
        [(1, "kept"), (2, "new"), (3, "later"), (None, None)],
    )


def test_batch_writes_are_idempotent_and_latest_batch_wins_per_key(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    for batch_id, values in [
        (2, "(1, 'old'), (2, 'kept')"),
        (11, "(1, 'new')"),
        (2, "(3, 'repeated')"),
    ]:
        table.add(rows(spark, values), batch_id)
    assert_same_rows(
        spark.read.parquet(table.path), [(1, "old", 2), (2, "kept", 2), (1, "new", 11)]
    )
    assert_same_rows(table.read(11), [(1, "new", 11)])
    assert_same_rows(table.newest(["key"]), [(1, "new"), (2, "kept")])
    assert table.next_id() == 12


def test_uncommitted_batch_is_not_visible(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    table.add(rows(spark, "(1, 'first')"), 0)
    with patch.object(Folder, "rename", side_effect=OSError), pytest.raises(OSError):
        table.add(rows(spark, "(1, 'lost')"), 1)
    assert_same_rows(spark.read.parquet(table.path), [(1, "first", 0)])
    assert table.add(rows(spark, "(1, 'second')"), 1)


def test_interrupted_replace_keeps_table_readable_and_deletes_no_files(spark, tmp_path):
    table = Snapshot(spark, tmp_path / "table")
    observed_values = []
    for value in ("oldest", "old"):
        table.replace(rows(spark, f"(1, '{value}')"))
    original_files = {path.name for path in tmp_path.rglob("part-*")}

    def append_suffix():
        observed_values.append(table.read().first().value)
        table.replace(table.read().selectExpr("key", "value || '!' AS value"))

    assert run_with_interruptions(append_suffix) == 1 and observed_values == [
        "old",
        "old",
    ]
    assert_same_rows(spark.read.parquet(table.path), [(1, "old!")])
    assert original_files <= {path.name for path in tmp_path.rglob("part-*")}


def test_updates_are_not_written_on_dry_run_or_empty_input(spark, tmp_path):
    updates_df = rows(spark, "(1, NULL)")
    assert write_updates(updates_df, tmp_path, dry_run=True).count() == 1
    assert write_updates(updates_df.limit(0), tmp_path).count() == 0
    assert not list(tmp_path.iterdir())
    write_updates(updates_df, tmp_path)
    assert (
        "".join(part.read_text() for part in tmp_path.glob("*/part-*"))
        == '{"key":1,"value":null}\n'
    )


def test_outbox_writes_latest_updates_with_api_field_names_and_archives_previous(
    spark, tmp_path
):
    for txn_id in ("old", "new"):
        updates_df = spark.sql(
            f"SELECT '{txn_id}' AS txn_id, DATE '2021-06-01' AS txn_date"
        )
        assert_same_rows(write_updates(updates_df, tmp_path), updates_df)
    assert_same_rows(
        spark.read.json(f"{tmp_path}/updates").select("id", "date"),
        [("new", "2021-06-01")],
    )
    assert "old" in "".join(
        part.read_text() for part in tmp_path.glob("_superseded/updates/*/part-*")
    )


def test_outbox_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "updates").mkdir()
    (tmp_path / "updates/notes.txt").write_text("not ours")
    with pytest.raises(InputError, match="holds other files"):
        write_updates(rows(spark, "(1, 'a')"), tmp_path)
    assert [path.name for path in tmp_path.rglob("*")] == ["updates", "notes.txt"]
