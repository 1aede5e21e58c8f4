"""Command-line interface: ``python -m chargetrace {job,query,list}``."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from chargetrace.errors import InputError
from chargetrace.functions.names import NAMING_STYLES
from chargetrace.jobs import ingest, merges, models, reconcile, search, streams
from chargetrace.jobs.run import Run
from chargetrace.plans.catalog import QUERIES, collect_public_functions
from chargetrace.rules import Rules
from chargetrace.session import build_session
from chargetrace.sources.reports import ReportOptions
from chargetrace.sources.tables import Inputs, Tables

JOBS = collect_public_functions(reconcile, search, ingest, merges, streams, models)

_MAX_DISPLAY_ROWS = 20
# Maps each input table to its CLI flag and a help suffix listing the formats accepted besides Parquet.
_INPUT_OPTIONS = {
    "item_report": ("--items", ", a CSV file or a folder of downloads"),
    "order_report": ("--orders", ", a CSV file or a folder of downloads"),
    "ledger_txns": ("--ledger", ", a JSON body or a folder of them"),
    "report_files": ("--files", " or a folder of downloads"),
    "ledger_responses": ("--responses", " or a folder of JSON bodies"),
    "ledger_edits": ("--edits", ""),
    "confirmed_matches": ("--confirmations", ""),
    "budget_categories": ("--categories", ""),
    "gift_card_payments": ("--gift-cards", ", if there is one"),
    "charge_reviews": ("--reviews", ", if there is one"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or a query and print its report as JSON."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        if options.command == "list":
            _list_jobs_and_queries()
        else:
            _execute(options.command, options.name, _prepare_run(vars(options)))
    except InputError as error:
        parser.error(str(error))


def _list_jobs_and_queries() -> None:
    for kind, functions in (("job", JOBS), ("query", QUERIES)):
        for name, function in functions.items():
            print(f"{kind} {name}: {function.__doc__.splitlines()[0]}")


def _prepare_run(options: dict[str, Any]) -> Run:
    rules = Rules(**{rule.name: options[rule.name] for rule in fields(Rules)})
    paths = {table: options[table] for table in _INPUT_OPTIONS if options[table]}
    inputs = Inputs(
        options["data"],
        paths,
        ReportOptions(options["header_style"], options["newest_only"]),
    )
    run_options = {
        name: options[name] for name in ("dry_run", "saved_model", "files_per_batch")
    }
    return Run(
        Tables(build_session(options["master"]), inputs),
        options["output"],
        rules,
        **run_options,
    )


def _execute(command: str, name: str, run: Run) -> None:
    skipped = run.tables.skipped_reports()
    if not run.output:
        run.query(name).show(_MAX_DISPLAY_ROWS, truncate=60)
        for table, files in skipped.items():
            print(f"Older files of {table} that were skipped: {files.count()}")
        return
    for table, files in skipped.items():
        run.publish(f"older_files/{table}", files)
    result = JOBS[name](run) if command == "job" else run.publish(name, run.query(name))
    if run.dry_run:
        run.report["first_rows"] = [
            row.asDict(recursive=True) for row in result.take(_MAX_DISPLAY_ROWS)
        ]
    print(
        json.dumps(
            {command: name, "output": run.output, **run.report}, indent=2, default=str
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargetrace", description="Explain card charges from purchase reports."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all jobs and queries")
    for command, names, description in (
        ("job", JOBS, "run a job and write all its outputs"),
        (
            "query",
            QUERIES,
            "write a query's result as a table, or show its first rows if no output is given",
        ),
    ):
        subparser = commands.add_parser(
            command, help=description, description=description
        )
        subparser.add_argument(
            "name", choices=names, metavar="NAME", help="as the list command shows it"
        )
        subparser.add_argument(
            "--output",
            required=command == "job",
            metavar="FOLDER",
            help="where outputs are kept",
        )
        _add_run_options(subparser)
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="count and show rows, but write no output",
    )
    parser.add_argument(
        "--saved-model", metavar="FOLDER", help="use a model that an earlier run saved"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=Run.files_per_batch,
        metavar="N",
        help="for stream jobs",
    )
    parser.add_argument(
        "--master", metavar="URL", help="Spark master, if spark-submit does not set it"
    )
    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder that holds <table>.parquet for every input not named",
    )
    for table, (option, help_suffix) in _INPUT_OPTIONS.items():
        inputs.add_argument(
            option, dest=table, metavar="PATH", help=f"the {table} table{help_suffix}"
        )
    style_help = "how CSV headers become column names (default: %(default)s)"
    inputs.add_argument(
        "--header-style",
        choices=NAMING_STYLES,
        default=ReportOptions.header_style,
        help=style_help,
    )
    inputs.add_argument(
        "--newest-only",
        action="store_true",
        help="of a folder of reports, read each owner's newest",
    )
    rules = parser.add_argument_group("rules")
    for rule in fields(Rules):
        rules.add_argument(
            f"--{rule.name.replace('_', '-')}",
            type=date.fromisoformat if rule.type is date else rule.type,
            default=rule.default,
            metavar=rule.type.__name__.upper(),
            help=f"{rule.metadata['meaning']} (default: %(default)s)",
        )
