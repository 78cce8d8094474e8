"""Test that results are unchanged when Spark recomputes shuffle output after executor loss."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, settings
from tiffin.jobs import JOBS


def lose_shuffle_output(spark) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("order_offset_pages", "order_pages"),
        ("user_identity_clusters", "login_clusters"),
    ],
    ids=["sampled cuts", "iteration"],
)
def test_result_can_be_recomputed_from_shared_storage(spark, small_tables, job, sql):
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = JOBS[job](spark, small_tables)
        result_df.collect()
        lose_shuffle_output(spark)
        assert_matches_sql(result_df, sql, small_tables)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
