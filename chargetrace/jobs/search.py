"""Jobs that suggest matches between charges and purchased items or shipments."""

from pyspark.sql import DataFrame

from chargetrace.jobs.run import Run
from chargetrace.operators import accuracy, combinations, orders
from chargetrace.plans.sides import load_recent_charges_and_items


def guess_charge_items(run: Run) -> DataFrame:
    """Write the combinations of recent items that sum to each recent charge, and the charges with no match."""
    return _publish_suggestions(
        run, *load_recent_charges_and_items(run.tables, run.rules)
    )


def guess_from_newest_report(run: Run) -> DataFrame:
    """Run the combination search on each owner's latest date-named download and latest ledger response."""
    return _publish_suggestions(
        run,
        *combinations.load_search_inputs(
            run.tables.files, run.tables.responses, run.rules
        )
    )


def best_joint_explanation(run: Run) -> DataFrame:
    """Write disjoint ``explanations`` of all open charges, and report their ``agreement`` with confirmed orders."""
    tables = run.tables
    explanations = run.publish("explanations", run.query("best_joint_explanation"))
    confirmed = accuracy.get_confirmed_orders(
        tables.optional("confirmed_matches"), tables.ledger
    )
    balances = orders.check_order_balances(tables.lines, tables.shipments)
    by_verdict = (
        accuracy.compute_explanation_agreement(explanations, confirmed, balances)
        .sort("verdict")
        .collect()
    )
    run.report["agreement"] = [row.asDict() for row in by_verdict]
    return explanations


def maximum_matching(run: Run) -> DataFrame:
    """Write the size and pairs of a maximum bipartite matching between charges and shipments."""
    run.publish("pairs", run.query("maximum_pairs"))
    return run.publish("amounts", run.query("maximum_matching"))


def _publish_suggestions(
    run: Run, charges: DataFrame, recent_items: DataFrame
) -> DataFrame:
    item_sets = combinations.explain_charges(
        charges, recent_items, run.rules.max_set_size
    )
    suggestions = run.publish(
        "suggestions", combinations.with_members(item_sets, recent_items)
    )
    run.publish("unexplained", combinations.unexplained_charges(charges, suggestions))
    return suggestions
