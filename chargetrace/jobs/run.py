"""Job execution context: inputs, configuration and output writers."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.plans.catalog import run_query
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import materialize
from chargetrace.sources.store import Snapshot
from chargetrace.sources.tables import Tables
from chargetrace.streaming.feeds import DEFAULT_FILES_PER_BATCH


@dataclass
class Run:
    """Context for a single job run. ``report`` collects the metrics and output paths shown to the user."""

    tables: Tables
    output: str
    rules: Rules = DEFAULT_RULES
    dry_run: bool = False
    saved_model: str | None = None
    files_per_batch: int = DEFAULT_FILES_PER_BATCH
    report: dict[str, Any] = field(default_factory=dict)

    def query(self, name: str) -> DataFrame:
        """Run a named query against this run's inputs."""
        return run_query(name, self.tables.spark, self.tables.inputs, self.rules)

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        skip_empty: bool = False,
    ) -> DataFrame:
        """Overwrite the named output with ``df`` and return the stored data. A dry run only counts the rows.

        With ``skip_empty``, an empty DataFrame is written only if the output already exists, to clear stale rows.
        """
        table = Snapshot(self.tables.spark, f"{self.output}/{name}", file_format)
        if self.dry_run or (skip_empty and not table.exists() and df.isEmpty()):
            self.report[name] = {"rows": df.count(), "path": None}
            return df
        observation = Observation()
        stored = table.replace(df.observe(observation, F.count("*").alias("rows")))
        self.report[name] = {**observation.get, "path": table.path}
        return stored

    def send(self, documents: DataFrame) -> DataFrame:
        """Write ledger service documents to the ``updates`` outbox and, with their owner, to ``batches``."""
        documents = materialize(documents)
        document_count, txn_count = documents.agg(
            F.count("*"), F.sum("txn_count")
        ).first()
        self.report |= {
            "updated_transactions": txn_count or 0,
            "updates": {"rows": document_count, "path": None},
        }
        outbox = Snapshot(self.tables.spark, f"{self.output}/updates", "text")
        if not self.dry_run and (document_count or outbox.exists()):
            outbox.replace(documents.select("payload"))
            self.report["updates"]["path"] = outbox.path
        self.publish("batches", documents, skip_empty=True)
        return documents

    def state_folder(self) -> str:
        """Return the output folder for a stateful job. Dry runs are unsupported and raise ``InputError``."""
        if self.dry_run:
            raise InputError(
                "This job keeps state in its output folder and has no dry run; run its query instead"
            )
        return self.output
