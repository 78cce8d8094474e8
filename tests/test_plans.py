"""Test physical plan properties that affect performance on large or skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import get_executed_plan, settings
from tiffin.marts.ledger import ledger_from_feeds
from tiffin.marts.settlement import settlement_from_feeds
from tiffin.model.deliveries import get_delivery_records
from tiffin.model.orders import current_orders
from tiffin.operators import as_of
from tiffin.operators.joins import lookup
from tiffin.operators.ordered import with_preceding_aggregate
from tiffin.sources.feeds import ALL_SOURCES, DELIVERIES, ORDERS, read_feeds

# Thresholds under which a few thousand rows behave like tables too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def feeds(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield read_feeds(spark, small_tables, ALL_SOURCES)


@pytest.fixture
def uneven(spark):
    """Yield a skewed DataFrame in which one key accounts for a third of the rows."""
    with settings(spark, LARGE_TABLE_CONF):
        df = spark.range(60_000, numPartitions=16)
        yield df.selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "id", "xxhash64(id) AS value"
        )


@pytest.mark.parametrize("mart", [ledger_from_feeds, settlement_from_feeds])
def test_marts_avoid_python_udfs_cross_joins_and_single_partitions(feeds, mart):
    plan = get_executed_plan(mart(feeds))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_ledger_scans_orders_once_with_column_pruning(feeds):
    (read_schema,) = re.findall(
        "ReadSchema: (.*order_items.*)", get_executed_plan(ledger_from_feeds(feeds))
    )
    assert not re.search("name|statuses|cost|payment|fetched_at", read_schema)


def test_superseded_order_versions_are_dropped_before_shuffle(feeds):
    plan = get_executed_plan(current_orders(feeds[ORDERS]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_payload_is_parsed_once_for_all_validation_rules(feeds):
    assert (
        get_executed_plan(get_delivery_records(feeds[DELIVERIES])).count("from_json(")
        == 1
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(uneven):
    counts_df = uneven.groupBy("key").count()
    joined_df = (
        lookup(uneven, counts_df, "key")
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(spark.range(1), spark.range(1).selectExpr("CAST(id AS int)"), "id")


def test_settlement_does_not_shuffle_raw_payloads(feeds):
    exchanges = re.findall(
        "Exchange .*", get_executed_plan(settlement_from_feeds(feeds))
    )
    assert exchanges and not any("event_value" in exchange for exchange in exchanges)


def test_as_of_join_uses_merge_only_for_keys_with_long_history(spark, monkeypatch):
    versions_df = spark.range(1050).selectExpr(
        "greatest(id - 999, 0) AS key", "id AS active_from"
    )
    df = spark.range(510).selectExpr("id % 51 AS key", "id AS time")
    calls, original = [], as_of._join_by_merge
    monkeypatch.setattr(
        as_of, "_join_by_merge", lambda *args: calls.append(args) or original(*args)
    )
    assert as_of.join_as_of(df, versions_df, "key", "time").dropna().count() == 510
    assert [row.key for row in calls[0][0].collect()] == [0] * 10


def test_running_aggregate_splits_hot_key_across_partitions(uneven):
    running_df = with_preceding_aggregate(
        uneven, ["key"], ["id"], "max", col("value"), "so_far"
    )
    stats_df = running_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("so_far")
    )
    assert max(partition.rows for partition in stats_df.collect()) < 60_000 / 6
