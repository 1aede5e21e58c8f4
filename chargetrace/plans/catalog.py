"""Registry of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from chargetrace.plans import (
    combinations,
    ledger,
    matching,
    merges,
    orders,
    predictions,
    reconcile,
    reports,
    spending,
    steps,
    streams,
)
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.sources.tables import Source

_SQL_DIR = files("chargetrace.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def collect_public_functions(*modules: object) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    reconcile,
    orders,
    combinations,
    matching,
    reports,
    ledger,
    spending,
    merges,
    streams,
    predictions,
    steps,
)


def run_query(
    name: str, spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run a query by name, passing ``rules`` if its signature accepts them."""
    query = QUERIES[name]
    return (
        query(spark, source, rules)
        if "rules" in inspect.signature(query).parameters
        else query(spark, source)
    )


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_query_sql(name: str) -> str:
    """Build a query as a single DuckDB statement over the input tables, using the default rules.

    Each SQL file declares its dependencies in a ``-- Uses:`` line. They are included as common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
