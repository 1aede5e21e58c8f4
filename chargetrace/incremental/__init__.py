"""Incrementally maintained tables. Every merge is idempotent and can resume after an interruption."""
