"""JSON serialization and parsing of order system documents for staging envelopes and exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tiffin.functions.json_text import to_canonical_json
from tiffin.functions.times import at
from tiffin.sources.feeds import ORDERS, RESTAURANTS, USERS, Source
from tiffin.storage.folders import materialize

# Maps feed column names to document field names where the two differ.
_FIELD_NAMES = {
    ORDERS: {"order_id": "_id", "order_date": "date", "order_user": "user"},
    RESTAURANTS: {"restaurant_id": "_id"},
    USERS: {"user_id": "_id"},
}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Matches Extended JSON wrappers for exported ids, timestamps and decimals, e.g. {"$oid": "65a1"}.
_EXTENDED_JSON_PATTERN = r'\{\s*"\$(?:oid|date|numberDecimal)"\s*:\s*("[^"\\]*")\s*\}'


def document_columns(source: Source) -> list[str]:
    """Return a feed's document columns, excluding ingestion metadata."""
    return [name for name in source.schema.names if name not in ("seq", "fetched_at")]


def _document_schema(source: Source, columns: Sequence[str]) -> StructType:
    field_names = _FIELD_NAMES[source]
    return StructType(
        [
            StructField(field_names.get(name, name), source.schema[name].dataType)
            for name in columns
        ]
    )


def stored_document_schema(source: Source) -> StructType:
    """Return the schema of a stored document; ``seq`` is null if the store does not provide it."""
    return _document_schema(source, ["seq", *document_columns(source)])


def _timestamps_as_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _timestamps_as_strings(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_timestamps_as_strings(data_type.elementType))
    return StringType() if isinstance(data_type, TimestampNTZType) else data_type


def with_document_json(
    source: Source, df: DataFrame, json_column: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Rename feed columns to document field names and add the JSON document as ``json_column``."""
    schema = _document_schema(source, [*document_columns(source), *extra])
    return df.withColumnsRenamed(_FIELD_NAMES[source]).withColumn(
        json_column, to_canonical_json(schema)
    )


def parse_documents(
    source: Source, df: DataFrame, json_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add the given feed columns, parsed from ``json_column``, and an ``is_corrupt`` flag.

    Timestamps are parsed as strings and then cast, which ignores a time zone suffix instead of
    failing on it. Exploding a single-element array stops Spark from re-parsing the JSON in each
    downstream filter.
    """
    schema = _document_schema(source, columns)
    json_schema = _timestamps_as_strings(schema).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    document = from_json(
        json_column, json_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    return df.withColumn("_document", explode(array(document))).selectExpr(
        *df.columns,
        *(
            f"try_cast(_document.{field.name} AS {field.dataType.simpleString()}) AS {name}"
            for field, name in zip(schema, columns)
        ),
        f"_document IS NULL OR _document.{_CORRUPT_RECORD_COLUMN} IS NOT NULL AS is_corrupt",
    )


def export_lines(source: Source, df: DataFrame) -> DataFrame:
    """Add a ``line`` column containing the document and its ``seq`` as a JSON Lines record."""
    return with_document_json(source, df, "line", extra=["seq"])


def read_export(
    spark: SparkSession,
    source: Source,
    path: str | list[str],
    cutoff: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a collection's JSON Lines export files with the declared schema.

    Returns the documents updated strictly after ``cutoff``, using the feed's column names, and
    the corrupt records with their raw ``line`` and source ``file``. The files are parsed only
    once for both outputs.
    """
    columns = ["seq", *document_columns(source)]
    lines = spark.read.text(path).selectExpr(
        "value AS line", "_metadata.file_path AS file"
    )
    line = col("line")
    unwrapped = regexp_replace(line, _EXTENDED_JSON_PATTERN, "$1")
    plain_json = when(line.contains('"$'), unwrapped).otherwise(line)
    normalized = lines.filter(trim(line) != "").withColumn("text", plain_json)
    parsed = parse_documents(source, normalized, "text", columns)
    is_corrupt = col("is_corrupt")
    if cutoff is not None:
        parsed = parsed.filter(is_corrupt | (col("update_ts") > at(cutoff)))
    records = materialize(
        parsed.select(*columns, when(is_corrupt, line).alias("line"), "file")
    )
    return (
        records.filter(line.isNull()).select(*columns),
        records.select(line, "file").dropna(),
    )


def changed_order_headers(
    spark: SparkSession, path: str, cutoff: datetime, bad_records_path: str
) -> DataFrame:
    """List exported orders updated after ``cutoff``; append bad lines to ``bad_records_path``."""
    orders, corrupt_records = read_export(spark, ORDERS, path, cutoff)
    corrupt_records.write.mode("append").parquet(bad_records_path)
    return orders.select(
        "seq",
        "order_id",
        "update_ts",
        "final_status",
        col("restaurant.id").alias("restaurant_id"),
        coalesce(array_size("order_items"), lit(0)).alias("item_count"),
        "cost",
    )
