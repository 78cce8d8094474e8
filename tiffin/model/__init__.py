"""Transformations from source rows to business entity DataFrames, identified by business keys.

The single-pass jobs, the layered warehouse and the streaming jobs all share this business logic.
"""
