"""Reconcile card charges in a budgeting ledger with an online shop's purchase reports, using Spark."""

__version__ = "0.1.0"
