"""Run streaming jobs on a landing directory or backfill them from historical data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.joins import union_all
from tiffin.plans.loads import Load
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.feeds import Feeds, Source, read_feeds
from tiffin.sources.increments import MID_FEBRUARY, MID_MARCH, split_into_batches
from tiffin.sources.rejects import set_aside
from tiffin.storage.folders import COMPACT_CODEC, scratch_space
from tiffin.storage.recovery import recover_interrupted_overwrites


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming sources and the function that merges each micro-batch.

    Spark may replay a batch after a failure, so ``apply`` must be idempotent. It receives the
    output of ``Source.parsed_once`` and should select valid rows with ``Source.sound``.
    """

    sources: tuple[Source, ...]
    apply: Callable[[Load, Feeds], None]


def read_streams(
    spark: SparkSession,
    inbox_dir: str,
    sources: Sequence[Source],
    batch_bytes: int | None = None,
) -> Feeds:
    """Read each ``<inbox_dir>/<source>.parquet`` as a file stream with its declared schema."""
    rate_limit_options = (
        {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    )
    return {
        source: spark.readStream.schema(source.schema)
        .options(recursiveFileLookup="true", **rate_limit_options)
        .parquet(f"{inbox_dir}/{source.name}.parquet")
        for source in sources
    }


def start(
    job: StreamJob, streams: Feeds, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a job, resuming from the checkpoint under the warehouse root.

    Triggers every ``interval`` if set, otherwise processes the available data and stops. All sources
    share one query and therefore one checkpoint. Invalid rows are quarantined in every batch.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        load = Load(warehouse, after=batch_id, number=batch_id + 1)
        raw_feeds = {
            source: batch.dropna(subset=source.name).select(f"{source.name}.*")
            for source in job.sources
        }
        load_numbers = range(load.number, load.number + 1)
        with scratch_space(warehouse.spark):
            feeds = {source: source.parsed_once(df) for source, df in raw_feeds.items()}
            quarantine_tasks = (
                partial(set_aside, warehouse.root, *feed, load_numbers)
                for feed in feeds.items()
            )
            run_concurrently(
                warehouse.spark, [partial(job.apply, load, feeds), *quarantine_tasks]
            )

    recover_interrupted_overwrites(warehouse.spark, warehouse.root)
    tagged_streams = (
        streams[source].select(struct("*").alias(source.name)) for source in job.sources
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        union_all(tagged_streams, fill_missing=True)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{warehouse.root}/progress")
        .trigger(**trigger)
        .start()
    )


def publish_and_process(job: StreamJob, warehouse: Warehouse, batch: Feeds) -> None:
    """Append a batch to the warehouse inbox and run the job until all available data is processed."""
    inbox_dir = f"{warehouse.root}/inbox"
    write_tasks = (
        partial(
            df.write.mode("append").parquet,
            f"{inbox_dir}/{source.name}.parquet",
            compression=COMPACT_CODEC,
        )
        for source, df in batch.items()
    )
    run_concurrently(warehouse.spark, write_tasks)
    start(
        job, read_streams(warehouse.spark, inbox_dir, job.sources), warehouse
    ).awaitTermination()


def backfill_stream(
    spark: SparkSession,
    job: StreamJob,
    source: str,
    output: str | None,
    cutoffs: Sequence[datetime] = (MID_FEBRUARY, MID_MARCH),
    known: Collection[Source] = (),
) -> Warehouse:
    """Backfill a job from stored source tables in batches, restarting the query between batches.

    Sources listed in ``known`` are loaded in full with the first batch.
    """
    warehouse = Warehouse.at(spark, output)
    feeds = read_feeds(spark, source, job.sources)
    first_batch, *later_batches = split_into_batches(
        {src: feeds[src] for src in feeds if src not in known}, cutoffs
    )
    for batch in ({**feeds, **first_batch}, *later_batches):
        publish_and_process(job, warehouse, batch)
    return warehouse
