"""Structured Streaming jobs that keep stored tables up to date.

Payout months and settlement days accept late data indefinitely, so no job uses a watermark. State
is stored in tables, and each micro-batch is applied as an idempotent merge.
"""
