"""Test that results are unchanged when Spark recomputes partitions after executor loss."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, settings
from tests.test_recovery import lose_shuffle_output
from tiffin.llm.queries import repeated_passages, source_mix


@pytest.mark.parametrize("job", [repeated_passages, source_mix])
def test_recomputes_result_from_shared_storage_after_shuffle_loss(
    spark, small_tables, job
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = job(spark, small_tables)
        expected = result_df.collect()
        lose_shuffle_output(spark)
        assert_same_rows(result_df, expected)
