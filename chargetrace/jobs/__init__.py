"""Entry points that read inputs, run a query and write its outputs. Each takes a ``Run``."""
