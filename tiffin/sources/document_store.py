"""Incremental ingestion directly from a document store, using any Spark connector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.keys import content_digest
from tiffin.functions.times import at
from tiffin.operators.joins import union_all
from tiffin.session import run_concurrently
from tiffin.sources.documents import (
    document_columns,
    stored_document_schema,
    with_document_json,
)
from tiffin.sources.feeds import Source
from tiffin.storage.cursors import Cursor, CursorStore
from tiffin.storage.recovery import recover_interrupted_overwrites
from tiffin.storage.tables import BY_LOAD, SINGLE_PARTITION, Table, TableSpec

_ENVELOPE_DDL = "object_id string, object_value string, source_seq bigint"


@dataclass(frozen=True)
class Collection:
    """A document collection, with the Spark connector and options used to read it.

    ``source`` declares the document schema. The options may hold secrets and are never printed.
    """

    name: str
    source: Source
    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def changed_after(self, spark: SparkSession, cutoff: datetime | None) -> DataFrame:
        """Return documents with a non-null ``update_ts``, later than ``cutoff`` if one is given.

        The filter is pushed down to the store.
        """
        updated = col("update_ts")
        return self._documents(spark).filter(
            updated > at(cutoff) if cutoff else updated.isNotNull()
        )

    def undated(self, spark: SparkSession) -> DataFrame:
        """Return documents with a null ``update_ts``, which a timestamp cursor would miss."""
        return self._documents(spark).filter("update_ts IS NULL")

    def _documents(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.connector).options(**self.options)
        df = reader.schema(stored_document_schema(self.source)).load()
        return df.select(*stored_document_schema(self.source).names).toDF(
            "seq", *document_columns(self.source)
        )


@cache
def pulled_documents(name: str) -> TableSpec:
    """Return the landing table spec for a collection's envelopes, partitioned by load."""
    columns = f"{_ENVELOPE_DDL}, update_ts timestamp_ntz, load_no bigint"
    return TableSpec(f"pulled/{name}", columns, key=(), partitioning=BY_LOAD)


@cache
def undated_documents(name: str) -> TableSpec:
    """Return the table spec for documents with no ``update_ts``, deduplicated by content hash."""
    return TableSpec(
        f"undated/{name}",
        f"{_ENVELOPE_DDL}, digest binary",
        ("digest",),
        SINGLE_PARTITION,
    )


def _to_envelopes(source: Source, documents: DataFrame) -> DataFrame:
    return with_document_json(source, documents, "object_value").selectExpr(
        "_id AS object_id", "object_value", "seq AS source_seq", "update_ts"
    )


def pull_documents(
    spark: SparkSession, root: str, collections: Sequence[Collection]
) -> DataFrame:
    """Land each collection's changed documents under ``root`` as JSON, and list the landed rows.

    A collection's cursor is the maximum ``update_ts`` landed from it, never the time of the pull.
    It is saved after the data is written and returned as ``cursor_after``. Pulls are idempotent.
    """
    recover_interrupted_overwrites(spark, root)
    cursor_store = CursorStore(spark, root, "pulled")
    cursors = cursor_store.read()

    def pull(collection: Collection, cursor: Cursor) -> DataFrame:
        name = collection.name
        source = collection.source
        load_no = cursor.load_no + 1
        undated = _to_envelopes(source, collection.undated(spark))
        hashed = undated.withColumn("digest", content_digest("object_value"))
        Table(spark, root, undated_documents(name)).insert_new(
            hashed.dropDuplicates(["digest"])
        )
        table = Table(spark, root, pulled_documents(name))
        changed = _to_envelopes(source, collection.changed_after(spark, cursor.cut_off))
        table.overwrite_partitions(changed.withColumn("load_no", lit(load_no)))
        landed = table.read([load_no])
        if max_update_ts := landed.agg(F.max("update_ts")).first()[0]:
            cursor_store.save({name: Cursor(load_no, cut_off=max_update_ts)})
        return landed.select(
            lit(name).alias("collection"),
            "object_id",
            "update_ts",
            "source_seq",
            (at(max_update_ts) if max_update_ts else col("update_ts")).alias(
                "cursor_after"
            ),
        )

    return union_all(
        run_concurrently(
            spark, (partial(pull, c, cursors[c.name]) for c in collections)
        )
    )
