"""The staging layer: the latest valid version of each source record, in its raw form."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tiffin.functions.keys import surrogate_id
from tiffin.model.orders import DOCUMENT_VERSION_COLUMNS
from tiffin.operators.dedupe import hash_prefixed_key, latest_per_key
from tiffin.operators.joins import lookup
from tiffin.plans import schema
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources import feeds
from tiffin.sources.documents import with_document_json
from tiffin.sources.feeds import Feeds, Source
from tiffin.sources.increments import Increment, is_available, read_increment
from tiffin.sources.rejects import rejected_rows, set_aside
from tiffin.storage.cursors import Cursor, last_load
from tiffin.storage.folders import scratch_space
from tiffin.storage.recovery import recover_interrupted_overwrites
from tiffin.storage.tables import TableSpec

log = logging.getLogger(__name__)


class InvalidBatchError(ValueError):
    """Raised when a source row fails validation in strict mode."""


@dataclass(frozen=True)
class StagedBatch:
    """The number of rows read by a staging load, and the cursor to save for it."""

    rows_read: int
    cursor: Cursor


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StagingSpec:
    """Staging configuration for one source.

    Attributes:
        table: The staging table, upserted by its key.
        shape: Transforms valid source rows to the staging table's schema.
        journal: An optional history table that keeps every row, including superseded ones.
        full_pulls: Whether the source is read without a cursor, and compared with the journal.
        unique: Whether ``shape`` returns at most one row per key.
        lifted: The JSON payload fields that ``shape`` reads, or None for all fields.
    """

    table: TableSpec
    shape: Callable[[DataFrame], DataFrame] = _identity
    journal: TableSpec | None = None
    full_pulls: bool = False
    unique: bool = False
    lifted: tuple[str, ...] | None = None


def raw_envelopes(rows: DataFrame, key: str, *lifted: str) -> DataFrame:
    """Wrap each raw JSON ``payload`` in an envelope with its key and the ``lifted`` columns."""
    envelopes = rows.selectExpr(
        f"{key} AS object_id", "payload AS object_value", "seq AS source_seq", *lifted
    )
    return envelopes.withColumn("id", surrogate_id("object_id"))


def _document_envelopes(source: Source, rows: DataFrame) -> DataFrame:
    return raw_envelopes(
        with_document_json(source, rows, "payload"), "_id", "update_ts"
    )


def _order_envelopes(rows: DataFrame) -> DataFrame:
    # Deduplicate before serializing: most order states are superseded within their batch.
    latest = latest_per_key(
        rows, hash_prefixed_key("order_id"), DOCUMENT_VERSION_COLUMNS
    )
    return _document_envelopes(feeds.ORDERS, latest)


def _delivery_envelopes(rows: DataFrame) -> DataFrame:
    return raw_envelopes(rows, "delivery_id", "delivery_ts", "order_id AS order_key")


def _restaurant_list_rows(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "_id AS restaurant_id", "name AS restaurant_name", "seq AS source_seq"
    )


STAGING_BY_SOURCE = {
    feeds.RANKS: StagingSpec(schema.STG_RANKS),
    feeds.MEMBERS: StagingSpec(schema.STG_MEMBERS),
    feeds.OUTBOX: StagingSpec(schema.STG_EVENTS),
    feeds.ORDERS: StagingSpec(schema.STG_ORDERS, _order_envelopes, unique=True),
    feeds.USERS: StagingSpec(
        schema.STG_USERS, partial(_document_envelopes, feeds.USERS)
    ),
    feeds.RESTAURANTS: StagingSpec(
        schema.STG_RESTAURANTS,
        partial(_document_envelopes, feeds.RESTAURANTS),
        schema.RESTAURANT_JOURNAL,
    ),
    feeds.COURIERS: StagingSpec(
        schema.STG_COURIERS,
        partial(raw_envelopes, key="_id"),
        schema.COURIER_JOURNAL,
        full_pulls=True,
        lifted=("_id",),
    ),
    feeds.DELIVERIES: StagingSpec(
        schema.STG_DELIVERIES,
        _delivery_envelopes,
        lifted=("delivery_id", "delivery_ts", "order_id"),
    ),
    feeds.DELIVERY_RESTAURANTS: StagingSpec(
        schema.STG_DELIVERY_RESTAURANTS, _restaurant_list_rows
    ),
}

# The sources of a regular warehouse run.
STAGED_SOURCES = tuple(
    source
    for source, spec in STAGING_BY_SOURCE.items()
    if spec.table in schema.STAGING_TABLES
)


def stage_rows(
    warehouse: Warehouse, source: Source, rows: DataFrame, load_no: int
) -> None:
    """Upsert the valid rows of one batch into the source's staging table."""
    spec = STAGING_BY_SOURCE[source]
    staged = spec.shape(source.sound(rows)).withColumn("load_no", lit(load_no))
    if spec.journal:
        journal = warehouse[spec.journal]
        journal.overwrite_partitions(staged)
        staged = journal.read([load_no])
    warehouse[spec.table].upsert(staged, unique=spec.unique)


def _stage_batch(
    warehouse: Warehouse, source: Source, rows: DataFrame, load_range: range
) -> None:
    rows = source.parsed_once(rows, STAGING_BY_SOURCE[source].lifted)
    stage_valid = partial(stage_rows, warehouse, source, rows, load_range[-1])
    quarantine_invalid = partial(set_aside, warehouse.root, source, rows, load_range)
    if not warehouse.strict:
        run_concurrently(warehouse.spark, [stage_valid, quarantine_invalid])
    elif rejected := quarantine_invalid().select(source.position, "reasons").first():
        raise InvalidBatchError(
            f"{source.name} row {rejected[0]} breaks: {', '.join(rejected[1])}"
        )
    else:
        stage_valid()


def _read_unprocessed_entries(
    warehouse: Warehouse, source: Source, snapshots: DataFrame, last_load_no: int
) -> Increment:
    """Return the snapshot rows that no completed load has journaled or rejected.

    Rows are matched on ``seq`` alone. Their range is then pushed down so scans skip old snapshots.
    """
    journal = (
        warehouse[STAGING_BY_SOURCE[source].journal]
        .read()
        .select("source_seq", "load_no")
    )
    processed = (
        warehouse[rejected_rows(source)].read().select("seq", "load_no").union(journal)
    )
    unprocessed = lookup(
        snapshots,
        processed.filter(col("load_no") <= last_load_no).distinct(),
        "seq",
        "anti",
    )
    row_count, min_seq, max_seq = unprocessed.agg(
        count("*"), F.min("seq"), F.max("seq")
    ).first()
    bounded = unprocessed.filter(col("seq").between(min_seq, max_seq))
    return Increment(bounded, row_count, last_position=None)


def write_staging(
    warehouse: Warehouse, sources: Feeds, until: datetime | None = None
) -> dict[Source, StagedBatch]:
    """Stage each source's new rows without saving cursors. Sources with no new rows are omitted."""
    recover_interrupted_overwrites(warehouse.spark, warehouse.root)
    cursors = warehouse.cursors(schema.STAGING).read()
    load_no = last_load(cursors.values()) + 1

    def stage_source(source: Source, cursor: Cursor) -> StagedBatch | None:
        if STAGING_BY_SOURCE[source].full_pulls:
            snapshots = sources[source].filter(is_available(source, until))
            increment = _read_unprocessed_entries(
                warehouse, source, snapshots, cursor.load_no
            )
        else:
            increment = read_increment(source, sources[source], cursor, until)
        if not increment.row_count:
            return None
        with scratch_space(warehouse.spark):
            _stage_batch(
                warehouse,
                source,
                increment.rows,
                range(cursor.load_no + 1, load_no + 1),
            )
        log.info(
            "Load %d read %d rows of %s", load_no, increment.row_count, source.name
        )
        return StagedBatch(
            increment.row_count, Cursor(load_no, increment.last_position, until)
        )

    load_tasks = [
        partial(stage_source, source, cursors[source.name]) for source in sources
    ]
    batches = run_concurrently(warehouse.spark, load_tasks)
    return {source: batch for source, batch in zip(sources, batches) if batch}


def run_staging(
    warehouse: Warehouse, sources: Feeds, until: datetime | None = None
) -> dict[Source, StagedBatch]:
    """Stage each source incrementally from its cursor up to ``until``, then save the cursors."""
    batches = write_staging(warehouse, sources, until)
    cursors = {source.name: batch.cursor for source, batch in batches.items()}
    warehouse.cursors(schema.STAGING).save(cursors)
    return batches
