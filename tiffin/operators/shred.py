"""Parse a JSON string column into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline
from pyspark.sql.types import StructType

from tiffin.functions.json_text import extract_json_fields, cast_fields


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan with far fewer partitions than cores to parallelize expensive parsing.

    Scans with enough partitions are returned unchanged, so large inputs are never shuffled as text.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if 0 < 4 * df.rdd.getNumPartitions() <= cores else df


def shred(df: DataFrame, column: str, schema_ddl: str) -> DataFrame:
    """Add one typed column per field in ``schema_ddl``, with null for unparseable values.

    Also adds a ``texts`` struct of the raw values, which is null if the column is not a single
    JSON object. Both steps use single-row generators to stop Spark from inlining the parsing
    into every filter that references a field.
    """
    schema = StructType.fromDDL(schema_ddl)
    parsed = df.withColumn(
        "texts", explode(array(extract_json_fields(col(column), schema)))
    )
    return parsed.select("*", inline(array(cast_fields(col("texts"), schema))))
