"""Parquet tables with keyed merges, load cursors and scratch space on shared storage."""
