"""Input table locations and readers."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.operators.normalize import type_report
from chargetrace.sources.folders import Folder
from chargetrace.sources.landing import read_report_files, read_response_files
from chargetrace.sources.reports import (
    ITEMS,
    ORDERS,
    ReportOptions,
    list_superseded_reports,
    read_report,
)
from chargetrace.sources.responses import read_ledger
from chargetrace.sources.schemas import TABLE_SCHEMAS, to_ddl

_REPORT_KINDS = {"item_report": ITEMS, "order_report": ORDERS}
_FILE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "ledger_txns": read_ledger,
    "report_files": read_report_files,
    "ledger_responses": read_response_files,
}


@dataclass(frozen=True)
class Inputs:
    """Input locations: a base folder with one ``<table>.parquet`` per input, and per-table overrides in ``paths``.

    An override may point to a Parquet table or, for reports and the ledger, to downloaded CSV or JSON files.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    reports: ReportOptions = ReportOptions()

    def path(self, table: str) -> str:
        """Resolve the path of an input table."""
        if table in self.paths:
            return self.paths[table]
        if self.folder is None:
            raise InputError(f"No path is given for {table}")
        return f"{self.folder}/{table}.parquet"


Source = str | os.PathLike | Inputs


class Tables:
    """Input tables as DataFrames, each read with its declared schema."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.inputs = (
            source if isinstance(source, Inputs) else Inputs(os.fspath(source))
        )

    def read(self, table: str) -> DataFrame:
        """Read a raw input table, leaving report values as strings."""
        path = self.inputs.path(table)
        if self._is_csv_report(table):
            return read_report(
                self.spark, path, _REPORT_KINDS[table], self.inputs.reports
            )
        if table in self.inputs.paths:
            if table in _FILE_READERS and not self._holds_parquet(path):
                return _FILE_READERS[table](self.spark, path)
            missing = sorted(
                TABLE_SCHEMAS[table].keys() - set(self.spark.read.parquet(path).columns)
            )
            if missing:
                raise InputError(
                    f"{path} lacks these columns of {table}: {', '.join(missing)}"
                )
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(path)

    def optional(self, table: str) -> DataFrame:
        """Read an optional input, or return an empty DataFrame if it has no path override and is not in the base folder."""
        if (
            table in self.inputs.paths
            or self.inputs.folder
            and Folder(self.spark, self.inputs.path(table)).exists()
        ):
            return self.read(table)
        return self.spark.range(0).select(
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in TABLE_SCHEMAS[table].items()
            )
        )

    def skipped_reports(self) -> dict[str, DataFrame]:
        """Return the report files skipped by the ``newest_only`` option, keyed by table name."""
        options = self.inputs.reports
        return {
            table: list_superseded_reports(
                self.spark, self.inputs.path(table), kind, options.header_style
            )
            for table, kind in _REPORT_KINDS.items()
            if options.newest_only and self._is_csv_report(table)
        }

    @cached_property
    def lines(self) -> DataFrame:
        """The item report with dates and amounts parsed."""
        return type_report(self.read("item_report"))

    @cached_property
    def shipments(self) -> DataFrame:
        """The order report with dates and amounts parsed."""
        return type_report(self.read("order_report"))

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger transactions."""
        return self.read("ledger_txns")

    @property
    def books(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The reconciliation inputs (lines, shipments, ledger), in the order the operators expect."""
        return self.lines, self.shipments, self.ledger

    @cached_property
    def gift_payments(self) -> DataFrame:
        """The gift card payments with amounts parsed; empty if the table is absent."""
        return type_report(self.optional("gift_card_payments"))

    @cached_property
    def files(self) -> DataFrame:
        """The downloaded files, one per row."""
        return self.read("report_files")

    @cached_property
    def responses(self) -> DataFrame:
        """The ledger service responses, one per row."""
        return self.read("ledger_responses")

    def _is_csv_report(self, table: str) -> bool:
        has_report_override = table in _REPORT_KINDS and table in self.inputs.paths
        return has_report_override and not self._holds_parquet(self.inputs.path(table))

    def _holds_parquet(self, path: str) -> bool:
        if path.rstrip("/").endswith((".parquet", ".csv", ".json")):
            return path.rstrip("/").endswith(".parquet")
        return Folder(self.spark, path).first_file_name().endswith(".parquet")
