"""Jobs that load, cast, summarise and validate inputs. Malformed data goes to ``quarantine`` without failing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.names import DATE_KEYWORDS, MONEY_KEYWORDS
from chargetrace.jobs.run import Run
from chargetrace.keys import FILE_KEY
from chargetrace.operators import downloads, orders, quality
from chargetrace.operators.normalize import find_text_columns
from chargetrace.sources import reports, responses
from chargetrace.sources.reports import ITEMS, ORDERS, ReportKind


def read_item_reports(run: Run) -> DataFrame:
    """Load all downloaded item reports into ``lines``."""
    _publish_rejects(run, ITEMS)
    return run.publish("lines", run.query("read_item_reports"))


def read_order_reports(run: Run) -> DataFrame:
    """Load all downloaded order reports into ``shipments``."""
    _publish_rejects(run, ORDERS)
    return run.publish("shipments", run.query("read_order_reports"))


def load_all_report_columns(run: Run) -> DataFrame:
    """Load all columns of all reports into ``items`` and ``orders``, and write a per-file summary to ``files``."""
    files = run.tables.files
    style = run.tables.inputs.reports.header_style
    for kind in (ITEMS, ORDERS):
        run.publish(kind.name, downloads.parse_full_records(files, kind, style))
    run.publish("skipped_files", reports.filter_non_report_files(files, style))
    run.publish(
        "quarantine",
        reports.get_malformed_records(
            reports.filter_reports(files, ITEMS, ORDERS, style=style)
        ),
    )
    return run.publish("files", downloads.summarize_loaded_columns(files, style))


def read_ledger(run: Run) -> DataFrame:
    """Load the ledger service's successful responses into ``transactions``, with nested splits."""
    run.publish("quarantine", responses.failed_responses(run.tables.responses))
    return run.publish(
        "transactions", responses.get_fetched_transactions(run.tables.responses)
    )


def latest_snapshot(run: Run) -> DataFrame:
    """Write the latest download per owner and file name pattern, with its content, to ``snapshot``."""
    return run.publish(
        "snapshot",
        run.query("latest_snapshot").join(
            run.tables.files.select(*FILE_KEY, "csv_text"), FILE_KEY
        ),
    )


def type_item_report(run: Run) -> DataFrame:
    """Write the item report with totals in currency and typed dates to ``lines``."""
    return run.publish("lines", run.query("type_item_report"))


def type_order_report(run: Run) -> DataFrame:
    """Write the order report with milliunits and typed dates to ``shipments``, and report the converted columns."""
    raw = run.tables.read("order_report")
    run.report["converted"] = {
        "money": find_text_columns(raw, MONEY_KEYWORDS),
        "dates": find_text_columns(raw, DATE_KEYWORDS),
    }
    return run.publish("shipments", run.query("type_order_report"))


def order_digest(run: Run) -> DataFrame:
    """Write one row per order, with its date, total and a flat memo, to ``digest``."""
    return run.publish("digest", run.query("order_digest"))


def build_splits(run: Run) -> DataFrame:
    """Write one row per order, with its splits as an array of (amount, memo) structs, to ``splits``."""
    return run.publish(
        "splits", orders.build_nested_splits(run.tables.lines, run.tables.shipments)
    )


def report_file_audit(run: Run) -> DataFrame:
    """Write each download's file type and data quality results to ``audit``."""
    return run.publish("audit", run.query("report_file_audit"))


def report_row_rejects(run: Run) -> DataFrame:
    """Validate both reports, route their rows to ``clean`` or ``quarantine``, and list the invalid cells."""
    for table, kind in (("item_report", ITEMS), ("order_report", ORDERS)):
        validated = quality.with_validation_errors(run.tables.read(table), kind)
        run.publish(
            f"clean/{table}", validated.where(F.size("faults") == 0).drop("faults")
        )
        run.publish(f"quarantine/{table}", validated.where(F.size("faults") > 0))
    return run.publish("faulty_cells", run.query("report_row_rejects"))


def ledger_response_audit(run: Run) -> DataFrame:
    """Write each ledger fetch's outcome to ``audit``, and owners whose latest fetch failed to ``failing_owners``."""
    audit = run.publish("audit", run.query("ledger_response_audit"))
    run.publish("failing_owners", quality.failing_owners(audit))
    return audit


def ledger_field_history(run: Run) -> DataFrame:
    """Write every version of every edited field, with its validity period, to ``history``."""
    return run.publish("history", run.query("ledger_field_history"))


def _publish_rejects(run: Run, kind: ReportKind) -> None:
    files = reports.classify_files(run.tables.files)
    missing_columns = F.array_except(F.lit(list(kind.required)), "names").alias(
        "missing_columns"
    )
    unrecognized_files = files.where(F.col("file_kind") == "unknown_header")
    run.publish(
        "unknown_headers",
        unrecognized_files.select(*FILE_KEY, "file_name", "header", missing_columns),
    )
    run.publish(
        "quarantine",
        reports.get_malformed_records(files.where(F.col("file_kind") == kind.name)),
    )
