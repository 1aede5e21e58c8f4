"""Tests for jobs that ingest downloads, including their quarantine outputs."""

import os
from datetime import UTC

import pytest

from chargetrace.cli import JOBS
from chargetrace.errors import InputError
from chargetrace.jobs.run import Run
from chargetrace.operators.downloads import find_owners_missing_input
from chargetrace.session import settings
from chargetrace.sources.store import read_output
from chargetrace.sources.tables import Inputs, Tables
from tests.support import assert_same_rows, sql_rows, read_input_rows, write_tables


@pytest.fixture
def run_job(spark, awkward, tmp_path):
    def run(name, source=awkward):
        job_run = Run(Tables(spark, source), str(tmp_path / "output"))
        JOBS[name](job_run)
        return job_run.report

    return run


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: read_output(spark, tmp_path / "output" / name)


@pytest.fixture(scope="module")
def newest_as_tables(awkward, tmp_path_factory):
    """Load each owner's latest reports and response via SQL into the memo job's three input tables."""
    latest_file_ids = {}
    for file in sorted(
        sql_rows(awkward, "file_kinds"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    ):
        latest_file_ids[file["owner_id"], file["file_kind"]] = file["file_id"]
    valid_records = [
        row for row in sql_rows(awkward, "raw_records") if not row["broken"]
    ]
    records = [
        row for row in valid_records if row["file_id"] in latest_file_ids.values()
    ]
    return write_tables(
        tmp_path_factory.mktemp("newest"),
        item_report=[
            {**row, "line_id": row["record_no"]}
            for row in records
            if row["file_kind"] == "items"
        ],
        order_report=[
            {**row, "shipment_id": row["record_no"]}
            for row in records
            if row["file_kind"] == "orders"
        ],
        ledger_txns=sql_rows(awkward, "newest_fetch"),
    )


def select_columns(rows, *names):
    return [[row[name] for name in names] for row in rows]


def test_lists_owners_with_missing_inputs(spark, awkward, tmp_path):
    files = [
        row for row in read_input_rows(awkward, "report_files") if row["owner_id"] != 2
    ]
    responses = read_input_rows(awkward, "ledger_responses")
    responses = [
        {**row, "http_status": 500} if row["owner_id"] == 1 else row
        for row in responses
    ]
    tables = Tables(
        spark, write_tables(tmp_path, report_files=files, ledger_responses=responses)
    )
    missing_df = find_owners_missing_input(tables.files, tables.responses).where(
        "owner_id IN (1, 2)"
    )
    assert_same_rows(
        missing_df, [(1, ["ledger_response"]), (2, ["item_report", "order_report"])]
    )


@pytest.mark.parametrize(
    ("name", "kind", "table"),
    [
        ("read_item_reports", "items", "lines"),
        ("read_order_reports", "orders", "shipments"),
    ],
)
def test_reports_loaded_from_folder_match_table_input(
    awkward, tmp_path, run_job, output, name, kind, table
):
    for file in read_input_rows(awkward, "report_files"):
        path = (
            tmp_path
            / "downloads"
            / str(file["owner_id"])
            / f"{file['file_id']} {file['file_name'][-4:]}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["csv_text"] or "").encode())
    report = run_job(name, Inputs(paths={"report_files": str(tmp_path / "downloads")}))

    loaded_df = output(table).drop("file_id")
    assert_same_rows(
        loaded_df, select_columns(sql_rows(awkward, name), *loaded_df.columns)
    )
    malformed = [
        row
        for row in sql_rows(awkward, "raw_records")
        if row["broken"] and row["file_kind"] == kind
    ]
    assert_same_rows(
        output("quarantine").select("owner_id", "record_no"),
        select_columns(malformed, "owner_id", "record_no"),
    )
    file_kinds = [row["file_kind"] for row in sql_rows(awkward, "file_kinds")]
    assert report["unknown_headers"]["rows"] == file_kinds.count("unknown_header")


def test_ledger_loaded_from_folder_matches_table_input(
    spark, awkward, tmp_path, run_job, output
):
    for row in read_input_rows(awkward, "ledger_responses"):
        if row["http_status"] == 200:
            path = (
                tmp_path
                / "bodies"
                / f"owner_id={row['owner_id']}"
                / f"{row['response_id']}.json"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes((row["json_text"] or " ").encode())
            os.utime(
                path,
                (0, row["fetched_at"].replace(microsecond=0, tzinfo=UTC).timestamp()),
            )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        report = run_job(
            "read_ledger", Inputs(paths={"ledger_responses": str(tmp_path / "bodies")})
        )

    expected = [
        {**row, "fetched_at": row["fetched_at"].replace(microsecond=0)}
        for row in sql_rows(awkward, "fetched")
    ]
    columns = ["owner_id", "fetched_at", "txn_id", "txn_date", "amount", "memo"]
    assert_same_rows(
        output("transactions").select(*columns), select_columns(expected, *columns)
    )
    assert (
        not output("transactions")
        .where("get(subtransactions, 0).memo = 'gift'")
        .isEmpty()
    )
    assert report["quarantine"]["rows"] == [
        row["outcome"] for row in sql_rows(awkward, "responses")
    ].count("bad_body")


def test_snapshot_contains_selected_files(awkward, run_job, output):
    run_job("latest_snapshot")
    csv_by_file_id = {
        file["file_id"]: file["csv_text"]
        for file in read_input_rows(awkward, "report_files")
    }
    expected = [
        (row["file_id"], csv_by_file_id[row["file_id"]])
        for row in sql_rows(awkward, "latest_snapshot")
    ]
    assert_same_rows(output("snapshot").select("file_id", "csv_text"), expected)


def test_lists_owners_whose_latest_response_failed(awkward, run_job, output):
    run_job("ledger_response_audit")
    responses = sorted(
        sql_rows(awkward, "responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    latest_outcomes = {row["owner_id"]: row["outcome"] for row in responses}
    expected = [
        (owner_id, outcome)
        for owner_id, outcome in latest_outcomes.items()
        if outcome != "good"
    ]
    assert expected
    assert_same_rows(output("failing_owners").select("owner_id", "outcome"), expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("type_item_report", "lines"),
        ("order_digest", "digest"),
        ("report_file_audit", "audit"),
        ("ledger_field_history", "history"),
    ],
)
def test_output_table_matches_reference_query(awkward, run_job, output, name, table):
    expected = sql_rows(awkward, name)
    assert run_job(name)[table]["rows"] == len(expected)
    assert_same_rows(output(table), [row.values() for row in expected])


def test_converted_columns_are_reported(run_job):
    money_cols = [
        "subtotal",
        "shipping_charge",
        "total_promotions",
        "tax_charged",
        "total_charged",
    ]
    assert run_job("type_order_report")["converted"] == {
        "money": money_cols,
        "dates": ["order_date", "shipment_date"],
    }


def test_suggestions_from_downloads_include_line_items(awkward, run_job, output):
    report = run_job("guess_from_newest_report")
    records = {
        (row["file_id"], row["record_no"]): row
        for row in sql_rows(awkward, "read_item_reports")
    }
    suggestions = sql_rows(awkward, "guess_from_newest_report")
    matched = [row for row in suggestions if row["record_nos"]]
    line_items = [
        records[row["file_id"], int(record_no)] | row
        for row in matched
        for record_no in row["record_nos"].split(",")
    ]
    columns = ["owner_id", "txn_id", "order_date", "title", "item_total"]
    assert_same_rows(
        output("suggestions").select("line_ids", *columns),
        select_columns(line_items, "record_nos", *columns),
    )
    assert report["unexplained"]["rows"] == len(suggestions) - len(matched) > 0


def test_writes_maximum_matching(run_job, output):
    report = run_job("maximum_matching")
    assert (
        report["pairs"]["rows"]
        == sum(row.max_pairs for row in output("amounts").collect())
        > 0
    )


def test_rejects_table_with_wrong_schema(spark, awkward):
    mismatched_inputs = Inputs(
        paths={"item_report": str(awkward / "order_report.parquet")}
    )
    with pytest.raises(InputError, match="item_total"):
        Tables(spark, mismatched_inputs).read("item_report")
