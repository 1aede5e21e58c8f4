"""Test helpers for building small input tables and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from chargetrace.plans.catalog import build_query_sql
from chargetrace.sources.folders import Folder
from chargetrace.sources.schemas import (
    SERVICE_FIELD_NAMES,
    SPLITS_TYPE,
    TABLE_SCHEMAS,
    TRANSACTION_FIELDS,
)
from chargetrace.streaming.logs import DayLog

LOADED_AT = datetime(2021, 7, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SPLITS_TYPE: pa.list_(pa.struct([("amount", pa.int64()), ("memo", pa.string())])),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def june(day: int) -> date:
    """Return the given day of June 2021. Out-of-range days roll over into other months."""
    return date(2021, 5, 31) + timedelta(days=day)


def format_money(milliunits: int) -> str:
    """Format a ledger amount as a report currency string, inverting the sign."""
    return f"{'-' if milliunits > 0 else ''}${abs(milliunits) // 1000}.{abs(milliunits) % 1000:03d}"


def line(
    line_id: int,
    order_id: str | None,
    day: date | str | None,
    total: int | str | None,
    **fields,
) -> dict:
    """Build an ``item_report`` row."""
    ids = {
        "line_id": line_id,
        "owner_id": 1,
        "order_id": order_id,
        "loaded_at": LOADED_AT,
    }
    return {
        **ids,
        "order_date": _format_cell(day),
        "title": f"Item {line_id}",
        "item_total": _format_cell(total),
        **fields,
    }


def make_shipment(
    shipment_id: int,
    order_id: str | None,
    day: date | str | None,
    total: int | str | None,
    **fields,
) -> dict:
    """Build an ``order_report`` row."""
    ids = {
        "shipment_id": shipment_id,
        "owner_id": 1,
        "order_id": order_id,
        "loaded_at": LOADED_AT,
    }
    fees = {"shipping_charge": "$0.00", "total_promotions": "$0.00"}
    return {
        **ids,
        **fees,
        "order_date": _format_cell(day),
        "total_charged": _format_cell(total),
        **fields,
    }


def make_charge(txn_id: str, day: date, amount: int, **fields) -> dict:
    """Build a ``ledger_txns`` row. Defaults to an unapproved, uncategorised charge on the shop's card."""
    ids = {"txn_id": txn_id, "owner_id": 1, "loaded_at": LOADED_AT}
    defaults = {
        "account_name": "SHOP Card",
        "payee_name": "Web Shop",
        "category_name": "Uncategorized",
        "approved": False,
    }
    return {**ids, **defaults, "txn_date": day, "amount": amount, **fields}


def make_payment(
    payment_id: int, order_id: str | None, gift_amount: int | str, **fields
) -> dict:
    """Build a ``gift_card_payments`` row."""
    ids = {
        "payment_id": payment_id,
        "owner_id": 1,
        "order_id": order_id,
        "loaded_at": LOADED_AT,
    }
    return {
        **ids,
        "gift_amount": (
            format_money(-gift_amount) if isinstance(gift_amount, int) else gift_amount
        ),
        **fields,
    }


def make_edit(
    edit_id: int,
    txn_id: str,
    field_name: str,
    new_value: str | None,
    edited_at: datetime,
    **fields,
) -> dict:
    """Build a ``ledger_edits`` row."""
    ids = {
        "edit_id": edit_id,
        "owner_id": 1,
        "txn_id": txn_id,
        "edited_at": edited_at,
        "received_at": edited_at,
    }
    return {**ids, "field_name": field_name, "new_value": new_value, **fields}


def make_report_file(
    file_id: int, csv_text: str | None, file_name: str = "items.csv", **fields
) -> dict:
    """Build a ``report_files`` row. By default, files with higher IDs are newer."""
    ids = {
        "file_id": file_id,
        "owner_id": 1,
        "modified_at": LOADED_AT + timedelta(hours=file_id),
    }
    return {**ids, "file_name": file_name, "csv_text": csv_text, **fields}


def make_response(response_id: int, json_text: str | None, **fields) -> dict:
    """Build a ``ledger_responses`` row. By default, responses with higher IDs are newer."""
    ids = {
        "response_id": response_id,
        "owner_id": 1,
        "fetched_at": LOADED_AT + timedelta(hours=response_id),
    }
    return {**ids, "http_status": 200, "json_text": json_text, **fields}


def make_response_body(charges: Iterable[dict], **json_options) -> str:
    """Serialize charges as a JSON response body from the ledger service."""
    transactions = [
        {
            SERVICE_FIELD_NAMES.get(name, name): value
            for name, value in row.items()
            if name in TRANSACTION_FIELDS
        }
        for row in charges
    ]
    return json.dumps(
        {"data": {"transactions": transactions, "revision": 7}},
        default=str,
        **json_options,
    )


def append_rows(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in TABLE_SCHEMAS[table].items()
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(folder: Path, **rows: list[dict]) -> Path:
    """Write all input tables to a folder. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_rows(folder, table, rows.pop(table, []))
    assert not rows
    return folder


def read_input_rows(folder: Path, table: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def read_confirmed_orders(folder: Path) -> dict[str, str]:
    """Map each confirmed transaction ID to its most recently confirmed order ID."""
    rows = sorted(
        read_input_rows(folder, "confirmed_matches"),
        key=lambda row: (row["confirmed_at"], row["order_id"]),
    )
    return {row["txn_id"]: row["order_id"] for row in rows}


def read_outbox_updates(output_dir: Path) -> list[dict]:
    """Read all updates from a job's outbox as an external consumer would, without using this library."""
    lines = [
        text
        for part in (output_dir / "updates").rglob("part-*")
        for text in part.read_bytes().splitlines()
    ]
    return [
        update
        for text in lines
        for update in json.loads(text, parse_float=Decimal)["transactions"]
    ]


def run_sql(folder: Path, name: str) -> tuple[dict[str, str], list[tuple]]:
    """Run one of the library's SQL files in an in-process DuckDB. Return the Spark type of each column and the rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = folder / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(build_query_sql(name))
        types = {
            column: str(data_type).lower()
            for column, data_type, *_ in result.description
        }
        return {
            column: _SPARK_TYPES.get(dtype, dtype) for column, dtype in types.items()
        }, result.fetchall()


def sql_rows(folder: Path, name: str) -> list[dict]:
    """Run one of the library's SQL files and return the rows as dicts."""
    columns, rows = run_sql(folder, name)
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, reporting a sample of unexpected and missing rows on failure."""
    actual_counts, expected_counts = (
        Counter(
            repr(tuple(row))
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result: DataFrame, folder: Path, name: str) -> int:
    """Assert that a result's schema and rows match the reference SQL, and return the row count."""
    columns, rows = run_sql(folder, name)
    assert result.dtypes == list(columns.items())
    assert_same_rows(result, rows)
    return len(rows)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total shuffle write bytes across its stages."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of input records across its stages."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def run_with_interruptions(
    job: Callable[[], object], at_most: int = 9, after_commit: bool = False
) -> int:
    """Retry a job with injected failures until it completes, and return the number of failed attempts.

    Writes are committed by renames or by a log append. Attempt n fails just before its (n + 1)-th such operation.
    With ``after_commit``, it fails immediately after the n-th instead, before the job can record the commit.
    """

    def inject_failure(commit: Callable, remaining_commits: list[int]) -> Callable:
        def commit_or_fail(*args: object) -> object:
            if remaining_commits:
                remaining_commits.pop()
                result = commit(*args)
                if remaining_commits or not after_commit:
                    return result
            raise OSError("planned stop")

        return commit_or_fail

    for attempt in range(1, at_most + 1):
        remaining_commits = list(range(attempt))
        rename = inject_failure(Folder.rename, remaining_commits)
        add = inject_failure(DayLog.add, remaining_commits)
        with patch.object(Folder, "rename", rename), patch.object(DayLog, "add", add):
            try:
                job()
            except (OSError, StreamingQueryException) as error:
                assert "planned stop" in str(error)
            else:
                return attempt - 1
    job()
    return at_most


def _format_cell(value: date | int | str | None) -> str | None:
    if isinstance(value, date):
        return value.strftime("%m/%d/%y")
    return format_money(value) if isinstance(value, int) else value
