"""Select, validate and compare the files in owners' download folders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.csv_text import cell_value
from chargetrace.functions.dates import read_date, read_stamp
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import read_currency, read_milliunits, total
from chargetrace.functions.names import (
    FILE_NAME_PATTERNS,
    DATE_RANGE_PATTERN,
    NAMING_STYLES,
    column_kind,
    normalize_header,
)
from chargetrace.keys import FILE_KEY, ORDER_KEY, OWNER_KEY
from chargetrace.operators.normalize import type_report
from chargetrace.operators.skew import OrderedGroups, has_hot_key, skew_join
from chargetrace.sources import reports
from chargetrace.sources.reports import FILE_RECENCY_COLUMNS, ITEMS, ORDERS, ReportKind
from chargetrace.sources.responses import (
    GOOD_OUTCOME,
    flatten_transactions,
    get_latest_successful_responses,
    parse_responses,
)


def parse_typed_records(
    files: DataFrame, kind: ReportKind, all_cells: bool = False
) -> DataFrame:
    """Parse and cast well-formed records from all reports of one kind, keeping only required columns by default."""
    columns = kind.cells if all_cells else kind.required
    return type_report(
        reports.parse_valid_records(reports.filter_reports(files, kind), columns)
    )


def get_latest_report_rows(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Return the typed required columns of each owner's latest report of one kind, using record numbers as IDs."""
    return type_report(
        reports.parse_report_rows(reports.get_latest_reports(files, kind), kind)
    )


def get_latest_ledger(responses: DataFrame) -> DataFrame:
    """Return the transactions from each owner's latest successful response."""
    return flatten_transactions(get_latest_successful_responses(responses))


def find_owners_missing_input(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return owners that lack inputs required for reconciliation, with those inputs listed in ``missing``."""
    available = reports.classify_files(files).select(
        *OWNER_KEY, F.col("file_kind").alias("kind")
    )
    available = available.unionByName(
        parse_responses(responses).select(*OWNER_KEY, F.col("outcome").alias("kind"))
    )
    required = {
        ITEMS.name: "item_report",
        ORDERS.name: "order_report",
        GOOD_OUTCOME: "ledger_response",
    }
    missing = F.array(
        *(
            F.when(~F.bool_or(F.col("kind") == kind), name)
            for kind, name in required.items()
        )
    )
    return (
        available.groupBy(*OWNER_KEY)
        .agg(F.array_compact(missing).alias("missing"))
        .where(F.size("missing") > 0)
    )


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Return the latest file per owner and file name pattern, with the number of matching files."""
    matched_rules = F.array(
        *(
            F.when(F.col("file_name").rlike(pattern), rule)
            for rule, pattern in FILE_NAME_PATTERNS.items()
        )
    )
    return (
        files.withColumn("name_rule", F.explode(matched_rules))
        .where(F.col("name_rule").isNotNull())
        .groupBy(*OWNER_KEY, "name_rule")
        .agg(
            F.max(F.struct(*FILE_RECENCY_COLUMNS, "file_name")).alias("newest"),
            F.count("*").alias("file_count"),
        )
        .select(
            *OWNER_KEY,
            "name_rule",
            "newest.file_id",
            "newest.file_name",
            "newest.modified_at",
            "file_count",
        )
    )


def extract_header_names(files: DataFrame) -> DataFrame:
    """Return one row per report header cell, with its normalized name in each style and its inferred type."""
    headers = reports.filter_reports(files, ITEMS, ORDERS)
    cells = headers.select(
        "file_id", F.posexplode_outer("header").alias("place", "raw_name")
    )
    normalized = cells.withColumns(
        {
            f"{style}_name": normalize_header(F.col("raw_name"), style)
            for style in NAMING_STYLES
        }
    )
    occurrence_no = F.row_number().over(
        Window.partitionBy("file_id", "snake_name").orderBy("place")
    )
    return normalized.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "raw_name",
        "space_name",
        "runs_name",
        "chars_name",
        F.concat_ws(
            "_", "snake_name", F.when(occurrence_no > 1, occurrence_no.cast("string"))
        ).alias("snake_name"),
        column_kind(F.col("space_name")).alias("column_kind"),
    )


def parse_typed_cells(files: DataFrame, style: str) -> DataFrame:
    """Explode well-formed report records into one row per cell, with its raw value and a value typed by column name."""
    records = reports.get_valid_records(
        reports.filter_reports(files, ITEMS, ORDERS, style=style).transform(
            _with_column_kinds
        )
    )
    cell = F.posexplode(F.arrays_zip("names", "kinds", "cells")).alias("place", "cell")
    cells = records.select("*", cell).withColumn(
        "raw_value", evaluate_once(cell_value(F.col("cell.cells")))
    )
    return cells.select(
        "file_id",
        "record_no",
        (F.col("place") + 1).alias("column_no"),
        "owner_id",
        F.col("file_kind").alias("report_kind"),
        F.col("cell.names").alias("column_name"),
        F.col("cell.kinds").alias("column_kind"),
        "raw_value",
        F.when(F.col("cell.kinds") == "money", read_milliunits("raw_value")).alias(
            "money_value"
        ),
        F.when(F.col("cell.kinds") == "date", read_date("raw_value")).alias(
            "date_value"
        ),
    )


def parse_full_records(files: DataFrame, kind: ReportKind, style: str) -> DataFrame:
    """Parse all reports of one kind into typed records with a merged schema, filling missing columns with null."""
    renamed, column_names = reports.deduplicate_column_names(
        reports.filter_reports(files, kind, style=style)
    )
    return type_report(reports.parse_valid_records(renamed, column_names))


def summarize_loaded_columns(files: DataFrame, style: str) -> DataFrame:
    """Return each report's well-formed record count, column count, and money and date column names."""

    def get_columns_of_kind(kind: str) -> Column:
        return F.filter("names", lambda _, index: F.get("kinds", index) == kind).alias(
            f"{kind}_columns"
        )

    records = reports.split_records(
        reports.filter_reports(files, ITEMS, ORDERS, style=style)
    )
    row_count = F.count_if((F.col("record_no") > 0) & ~F.col("broken")).alias(
        "row_count"
    )
    file_stats = _with_column_kinds(
        records.groupBy(*FILE_KEY, "file_name", "file_kind", "names").agg(row_count)
    )
    summary = file_stats.select(
        "*",
        F.size("names").alias("column_count"),
        get_columns_of_kind("money"),
        get_columns_of_kind("date"),
    )
    return summary.drop("names", "kinds")


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's kind, its total, malformed and unparseable record counts, and the first file it duplicates."""
    is_report = F.col("file_kind").isin(ITEMS.name, ORDERS.name)
    classified = reports.classify_files(files).withColumn(
        "csv_text", F.when(is_report, F.col("csv_text"))
    )
    validated_columns = ["order_id", "order_date", "item_total", "total_charged"]
    raw_amount = F.when(
        F.col("file_kind") == ITEMS.name, F.col("item_total")
    ).otherwise(F.col("total_charged"))
    metadata_columns = [*FILE_KEY, "file_kind", "record_no", "broken"]
    records = reports.with_cells(
        reports.split_records(classified), validated_columns, metadata_columns
    ).withColumn("money", raw_amount)
    is_data_row = F.col("record_no") > 0
    is_unparseable = (
        F.col("order_id").isNull()
        | read_date("order_date").isNull()
        | read_currency("money").isNull()
    )
    record_counts = records.groupBy(*FILE_KEY, "file_kind").agg(
        F.when(is_report, F.count_if(is_data_row)).alias("record_count"),
        F.when(is_report, F.count_if(is_data_row & F.col("broken"))).alias(
            "broken_count"
        ),
        F.when(
            is_report, F.count_if(is_data_row & ~F.col("broken") & is_unparseable)
        ).alias("unreadable_count"),
    )
    return record_counts.join(_find_duplicate_files(files), FILE_KEY, "left").select(
        "file_id",
        "owner_id",
        "file_kind",
        "record_count",
        "broken_count",
        "unreadable_count",
        "copy_of",
    )


def compute_coverage_intervals(files: DataFrame) -> DataFrame:
    """Compute each owner's covered and uncovered date intervals from the date ranges in its file names."""
    start_date, end_date = (
        evaluate_once(
            read_stamp(F.regexp_extract("file_name", DATE_RANGE_PATTERN, group))
        )
        for group in (1, 2)
    )
    periods = (
        files.where(F.col("file_name").endswith(".csv"))
        .withColumn("first", start_date)
        .withColumn("last", end_date)
    )
    boundaries = F.expr(
        "inline(array(struct(first AS day, 1 AS change), struct(date_add(last, 1) AS day, -1 AS change)))"
    )
    daily_deltas = (
        periods.where(F.col("first") <= F.col("last"))
        .select(*OWNER_KEY, boundaries)
        .groupBy(*OWNER_KEY, "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    owner_window = Window.partitionBy(*OWNER_KEY).orderBy("day")
    active_file_count = F.sum("change").over(owner_window)
    segments = daily_deltas.withColumns(
        {
            "covered": active_file_count > 0,
            "flips": (
                (active_file_count > 0) != (active_file_count > F.col("change"))
            ).cast("int"),
            "until": F.date_sub(F.lead("day").over(owner_window), 1),
        }
    )
    intervals = (
        segments.withColumn("run_no", F.sum("flips").over(owner_window))
        .where(F.col("until").isNotNull())
        .groupBy(*OWNER_KEY, "run_no", "covered")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            F.sum("opened").alias("file_count"),
        )
    )
    day_count = (F.datediff("last_day", "first_day") + 1).alias("day_count")
    return intervals.select(
        *OWNER_KEY, "first_day", "last_day", day_count, "covered", "file_count"
    )


def get_order_versions(records: DataFrame, *aggregations: Column) -> DataFrame:
    """Group records by order and source file, and apply ``aggregations`` to each group."""
    return (
        records.where(F.col("order_id").isNotNull())
        .groupBy(*ORDER_KEY, *FILE_RECENCY_COLUMNS)
        .agg(*aggregations)
    )


def find_order_revisions(files: DataFrame) -> DataFrame:
    """Return order versions whose titles or prices differ from the previously downloaded version."""
    records = parse_typed_records(files, ITEMS).select(
        *ORDER_KEY, *FILE_RECENCY_COLUMNS, "record_no", "title", "item_total"
    )
    # Number duplicate lines so that the set difference below counts every occurrence.
    occurrence_no = F.row_number().over(
        Window.partitionBy(*ORDER_KEY, "file_id", "title", "item_total").orderBy(
            "record_no"
        )
    )
    numbered = records.repartition(*ORDER_KEY, "file_id").withColumn(
        "copy_no", occurrence_no
    )
    lines = F.collect_list(F.to_json(F.struct("title", "item_total", "copy_no"))).alias(
        "lines"
    )
    versions = get_order_versions(numbered, lines, total("item_total").alias("total"))
    history = OrderedGroups.of(
        versions, ORDER_KEY, FILE_RECENCY_COLUMNS, has_hot_key(files, OWNER_KEY)
    )
    version_pairs = history.previous(
        "before", F.struct("file_id", "lines", "total")
    ).rows.where("before IS NOT NULL")
    return version_pairs.select(
        *ORDER_KEY,
        "file_id",
        F.col("before.file_id").alias("previous_file_id"),
        F.size(F.array_except("lines", "before.lines"))
        .cast("bigint")
        .alias("lines_added"),
        F.size(F.array_except("before.lines", "lines"))
        .cast("bigint")
        .alias("lines_removed"),
        (F.col("total") - F.col("before.total")).alias("total_change"),
    ).where("lines_added + lines_removed > 0")


def _with_column_kinds(classified: DataFrame) -> DataFrame:
    return classified.withColumn(
        "kinds", evaluate_once(F.transform("names", column_kind))
    )


def _find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find each owner's duplicate files, comparing SHA-256 digests to avoid shuffling file contents."""
    digests = files.where(F.col("csv_text").isNotNull()).select(
        *FILE_KEY, evaluate_once(F.sha2("csv_text", 256)).alias("digest")
    )
    originals = digests.groupBy(*OWNER_KEY, "digest").agg(
        F.min("file_id").alias("copy_of"), F.count("*").alias("copies")
    )
    duplicates = skew_join(
        digests, originals.where(F.col("copies") > 1), [*OWNER_KEY, "digest"]
    )
    return duplicates.where(F.col("copy_of") < F.col("file_id")).select(
        *FILE_KEY, "copy_of"
    )
