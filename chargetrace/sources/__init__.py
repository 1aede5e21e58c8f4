"""Readers for reports and ledger responses, and writers for output tables and JSON payloads."""
