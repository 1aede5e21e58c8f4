"""Parse item and order reports from downloaded CSV files, resolving columns by header name."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.functions import csv_text
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.names import (
    FILE_NAME_PATTERNS,
    NAMING_STYLES,
    suffix_duplicate_names,
    normalize_header,
)
from chargetrace.functions.text import null_to_empty
from chargetrace.keys import FILE_KEY, ORDER_KEY, OWNER_KEY
from chargetrace.operators.skew import OrderedGroups, latest_per_group, skew_join
from chargetrace.session import materialize
from chargetrace.sources.landing import read_report_files
from chargetrace.sources.schemas import ITEM_CELLS, ORDER_CELLS

# Sort key that orders files from oldest to newest.
FILE_RECENCY_COLUMNS = ("modified_at", "file_id")
# Metadata columns added by the readers. A report column with a conflicting name is suffixed with its position.
_RESERVED_NAMES = (
    "",
    "file_id",
    "line_id",
    "loaded_at",
    "modified_at",
    "owner_id",
    "record_no",
    "shipment_id",
)


@dataclass(frozen=True)
class ReportKind:
    """A report type: the required columns that identify it, the columns to read and its row ID column."""

    name: str
    required: tuple[str, ...]
    cells: tuple[str, ...]
    row_id: str


ITEMS = ReportKind(
    "items", ("order_id", "order_date", "title", "item_total"), ITEM_CELLS, "line_id"
)
ORDERS = ReportKind(
    "orders",
    ("order_id", "order_date", "shipping_charge", "total_promotions", "total_charged"),
    ORDER_CELLS,
    "shipment_id",
)


@dataclass(frozen=True)
class ReportOptions:
    """CSV read options: the header naming style, and whether to skip older files or keep extra columns."""

    header_style: str = "space"
    newest_only: bool = False
    all_columns: bool = False

    def __post_init__(self) -> None:
        if self.header_style not in NAMING_STYLES:
            raise InputError(
                f"header_style must be one of {', '.join(NAMING_STYLES)}, not {self.header_style!r}"
            )


def classify_files(files: DataFrame, style: str = "space") -> DataFrame:
    """Add each file's ``header``, normalized column ``names`` and ``file_kind``, without parsing its data records."""

    def has_required_columns(kind: ReportKind) -> Column:
        return F.size(F.array_except(F.lit(list(kind.required)), "names")) == 0

    file_kind = (
        F.when(~F.col("file_name").endswith(".csv"), "not_csv")
        .when(null_to_empty("header_text") == "", "empty")
        .when(has_required_columns(ITEMS), ITEMS.name)
        .when(has_required_columns(ORDERS), ORDERS.name)
        .otherwise("unknown_header")
    )
    header = F.transform(
        csv_text.raw_cells(F.col("header_text")),
        lambda cell: null_to_empty(csv_text.cell_value(cell)),
    )
    with_headers = (
        files.withColumn(
            "header_text", evaluate_once(csv_text.extract_first_record("csv_text"))
        )
        .withColumn("header", header)
        .withColumn(
            "names",
            evaluate_once(
                F.transform("header", lambda cell: normalize_header(cell, style))
            ),
        )
    )
    if style == "snake":
        with_headers = with_headers.withColumn(
            "names", evaluate_once(suffix_duplicate_names(F.col("names")))
        )
    return with_headers.withColumn("file_kind", file_kind).drop("header_text")


def filter_reports(
    files: DataFrame, *kinds: ReportKind, style: str = "space"
) -> DataFrame:
    """The classified files whose header has the columns of one of these kinds."""
    return classify_files(files, style).where(
        F.col("file_kind").isin([kind.name for kind in kinds])
    )


def filter_non_report_files(files: DataFrame, style: str = "space") -> DataFrame:
    """Return the files not recognized as reports, with the reason in ``file_kind``."""
    non_reports = classify_files(files, style).where(
        ~F.col("file_kind").isin(ITEMS.name, ORDERS.name)
    )
    return non_reports.select(*FILE_KEY, "file_name", "file_kind")


def get_latest_reports(
    files: DataFrame, kind: ReportKind, name_rule: str = "any_csv"
) -> DataFrame:
    """Return each owner's latest report of the given type among files whose name matches ``name_rule``."""
    matching_files = files.where(
        F.col("file_name").rlike(FILE_NAME_PATTERNS[name_rule])
    )
    return latest_per_group(
        filter_reports(matching_files, kind), OWNER_KEY, *FILE_RECENCY_COLUMNS
    )


def split_records(reports: DataFrame) -> DataFrame:
    """Explode classified files into one row per record, with ``record_no``, ``record_text``, ``cells`` and ``broken``.

    The header is record 0. A file without records yields one row with null record columns.
    """
    passthrough_columns = [name for name in reports.columns if name != "csv_text"]
    records = reports.select(
        *passthrough_columns,
        F.posexplode_outer(csv_text.extract_records("csv_text")).alias(
            "record_no", "record_text"
        ),
    )
    is_malformed = (F.size("cells") != F.size("names")) | csv_text.has_open_quote(
        F.element_at("cells", -1)
    )
    return records.withColumn(
        "cells", evaluate_once(csv_text.raw_cells(F.col("record_text")))
    ).withColumn("broken", is_malformed)


def with_cells(
    records: DataFrame, names: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and, for each name, the value of the first matching CSV column (null if absent)."""
    requested_names = F.lit(list(names)).cast("array<string>")
    raw_values = F.transform(
        requested_names,
        lambda name: F.get("cells", F.array_position("names", name).cast("int") - 1),
    )
    with_values = records.withColumn(
        "_values", evaluate_once(F.transform(raw_values, csv_text.cell_value))
    )
    return with_values.select(
        *passthrough_columns,
        *(F.get("_values", index).alias(name) for index, name in enumerate(names)),
    )


def get_valid_records(reports: DataFrame) -> DataFrame:
    """Split reports into records, excluding headers and malformed records."""
    return split_records(reports).where((F.col("record_no") > 0) & ~F.col("broken"))


def parse_valid_records(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid records with the requested columns as strings."""
    return with_cells(
        get_valid_records(reports),
        columns,
        ["file_id", "record_no", "owner_id", "modified_at"],
    )


def deduplicate_column_names(reports: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the reports with unique column names, and the sorted union of those names for the combined schema.

    Duplicate, empty or reserved names get a space and their position appended. No naming style keeps spaces, so these cannot collide.
    """

    def make_unique(name: Column, index: Column) -> Column:
        has_conflict = name.isin(*_RESERVED_NAMES) | (
            F.array_position("names", name) <= index
        )
        return F.when(has_conflict, F.concat(name, F.lit(" "), index + 1)).otherwise(
            name
        )

    renamed = reports.withColumn(
        "names", evaluate_once(F.transform("names", make_unique))
    )
    return renamed, sorted(
        name for (name,) in renamed.select(F.explode("names")).distinct().collect()
    )


def get_malformed_records(reports: DataFrame) -> DataFrame:
    """Return records with the wrong cell count or an unclosed quote, for quarantine."""
    reason = F.when(
        csv_text.has_open_quote(F.element_at("cells", -1)), "open_quote"
    ).otherwise("cell_count")
    records = split_records(reports).where((F.col("record_no") > 0) & F.col("broken"))
    return records.select(
        "file_id",
        "record_no",
        "owner_id",
        "file_name",
        reason.alias("reason"),
        "record_text",
    )


def parse_report_rows(reports: DataFrame, kind: ReportKind) -> DataFrame:
    """Parse one report per owner into the required ``item_report`` or ``order_report`` columns; IDs are record numbers."""
    row_id = F.col("record_no").cast("bigint").alias(kind.row_id)
    loaded_at = F.col("modified_at").alias("loaded_at")
    return parse_valid_records(reports, kind.required).select(
        row_id, "owner_id", *kind.required, loaded_at
    )


def merge_report_rows(
    reports: DataFrame, kind: ReportKind, columns: Sequence[str]
) -> DataFrame:
    """Merge reports into one table, taking each order from the latest file that contains it.

    Records without an order ID are all kept. A row's ID is its record number plus 2^32 for each older file of its owner.
    """
    records = materialize(parse_valid_records(reports, columns))
    numbered_files = OrderedGroups.of(
        records.select(*OWNER_KEY, *FILE_RECENCY_COLUMNS).distinct(),
        OWNER_KEY,
        FILE_RECENCY_COLUMNS,
    ).number("_file_no")
    latest_file_per_order = records.groupBy(*ORDER_KEY).agg(
        F.max(F.struct(*FILE_RECENCY_COLUMNS))["file_id"].alias("_newest")
    )
    latest_records = skew_join(
        records,
        latest_file_per_order,
        ORDER_KEY,
        "left_anti",
        F.col("file_id") != F.col("_newest"),
    )
    with_file_no = skew_join(
        latest_records, numbered_files.rows.drop("modified_at"), FILE_KEY
    )
    row_id = (F.shiftleft(F.col("_file_no") - 1, 32) + F.col("record_no")).alias(
        kind.row_id
    )
    report_rows = with_file_no.select(
        row_id, "*", F.col("modified_at").alias("loaded_at")
    )
    return report_rows.drop(*FILE_RECENCY_COLUMNS, "record_no", "_file_no")


def read_report(
    spark: SparkSession,
    path: str,
    kind: ReportKind,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Read a CSV report, or a folder of downloaded reports, as one raw report table."""
    reports = _read_reports_of_kind(spark, path, kind, options.header_style)
    columns = list(kind.cells)
    if reports.isEmpty():
        raise InputError(
            f"No .csv file at {path} has the columns {', '.join(kind.required)}"
        )
    if options.newest_only:
        reports = latest_per_group(reports, OWNER_KEY, *FILE_RECENCY_COLUMNS)
    if options.all_columns:
        reports, names = deduplicate_column_names(reports)
        columns += [name for name in names if name not in kind.cells]
    return merge_report_rows(reports, kind, columns)


def list_superseded_reports(
    spark: SparkSession, path: str, kind: ReportKind, style: str
) -> DataFrame:
    """Return the report files that are skipped when reading only each owner's latest report."""
    report_files = _read_reports_of_kind(spark, path, kind, style).select(
        *OWNER_KEY, *FILE_RECENCY_COLUMNS, "file_name"
    )
    return report_files.join(
        latest_per_group(report_files, OWNER_KEY, *FILE_RECENCY_COLUMNS),
        FILE_KEY,
        "left_anti",
    )


def _read_reports_of_kind(
    spark: SparkSession, path: str, kind: ReportKind, style: str
) -> DataFrame:
    return filter_reports(read_report_files(spark, path), kind, style=style)
