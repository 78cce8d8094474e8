"""Validation of source records, audits of stored tables, and reconciliation between systems."""
