"""Surrogate keys and content digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, md5, octet_length, sha2, unhex


def _concat_length_prefixed(columns: tuple[str, ...]) -> Column:
    """Concatenate columns as length-prefixed strings so that distinct inputs cannot collide."""
    values = [col(column).cast("string") for column in columns]
    return concat_ws(
        ":", *(part for value in values for part in (octet_length(value), value))
    )


def surrogate_id(*business_key: str) -> Column:
    """Hash non-null business key columns into a 16-byte surrogate key.

    The result is deterministic across loads and needs no sequence or lookup. An 8-byte hash would
    start to collide at a few billion keys.
    """
    return unhex(md5(_concat_length_prefixed(business_key)))


def content_digest(*columns: str) -> Column:
    """Compute a SHA-256 digest of non-null columns to identify a record without storing it."""
    return unhex(sha2(_concat_length_prefixed(columns), 256))
