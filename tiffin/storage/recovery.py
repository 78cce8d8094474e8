"""Crash recovery for interrupted dynamic partition overwrites.

Spark first writes all replacement rows to a hidden staging directory inside the table and marks it
complete. Only then does it delete each old partition and move the new one into place. If the
application is killed during that commit, every missing row is still in the staging directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tiffin.storage.folders import exists, glob_paths, list_folder, touch

log = logging.getLogger(__name__)

_STAGING_SUCCESS_GLOB = "*/*/.spark-staging-*/_SUCCESS"
_APPLIED_MARKER = "_APPLIED"


def recover_interrupted_overwrites(spark: SparkSession, root: str) -> None:
    """Restore partitions from leftover staging directories in the tables under ``root``.

    Call this before reading or writing the tables, with no concurrent writers. The rows are
    copied, so recovery itself can safely be interrupted at any point. Each staging directory is
    then marked as applied and never reused.
    """
    for success_marker in glob_paths(spark, root, _STAGING_SUCCESS_GLOB):
        table_path, staging_name, _ = success_marker.rsplit("/", 2)
        staging_path = f"{table_path}/{staging_name}"
        if exists(spark, f"{staging_path}/{_APPLIED_MARKER}"):
            continue
        log.warning("Finishing an interrupted write to %s", table_path)
        for partition in list_folder(spark, staging_path):
            staged_df = spark.read.parquet(f"{staging_path}/{partition}")
            staged_df.write.mode("overwrite").parquet(f"{table_path}/{partition}")
        touch(spark, f"{staging_path}/{_APPLIED_MARKER}")
