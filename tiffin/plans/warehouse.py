"""Create and access the tables at a warehouse location."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tiffin.operators.joins import union_all
from tiffin.plans.schema import LAYER_TABLES, LAYERS, STG_RANKS
from tiffin.session import run_concurrently
from tiffin.sources.feeds import RANKS
from tiffin.storage.cursors import CursorStore
from tiffin.storage.folders import list_folder, new_checkpoint_path
from tiffin.storage.recovery import recover_interrupted_overwrites
from tiffin.storage.tables import Table, TableSpec


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the tables under one root directory.

    With ``strict``, any invalid source row or table rule violation fails its load, which then
    stores nothing. Otherwise invalid rows are quarantined and violations are reported.
    """

    spark: SparkSession
    root: str
    strict: bool = False

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Open the warehouse at ``location``, recovering any interrupted overwrites.

        Without a location, return a new warehouse in the checkpoint directory.
        """
        if location:
            recover_interrupted_overwrites(spark, location)
        return cls(spark, location or new_checkpoint_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec, strict=self.strict)

    def cursors(self, layer: str) -> CursorStore:
        return CursorStore(self.spark, self.root, layer)

    def create(self, *, daily: bool = False) -> None:
        """Create the tables of the three layers. Idempotent: existing data is preserved.

        ``daily`` partitions them by day instead of by month, which suits a large warehouse.
        """
        run_concurrently(
            self.spark,
            (partial(self[spec].create, daily=daily) for spec in LAYER_TABLES),
        )

    def inventory(self) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` of each declared table that exists."""
        layer_by_path = {
            f"{layer}/{name}": layer
            for layer in LAYERS
            for name in list_folder(self.spark, f"{self.root}/{layer}")
        }
        return union_all(
            self[spec]
            .read()
            .select(
                lit(layer_by_path[spec.path]).alias("layer"),
                lit(spec.name).alias("table_name"),
                count("*").alias("row_count"),
            )
            for spec in LAYER_TABLES
            if spec.path in layer_by_path
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view, such as ``dds_dm_orders``."""
        for spec in LAYER_TABLES:
            self[spec].read().createOrReplaceTempView(spec.path.replace("/", "_"))


def warehouse_init(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create the tables, seed the loyalty ranks, rerun creation, and return the table inventory.

    The seeded ranks are still counted afterwards, which shows that creation is idempotent.
    """
    warehouse = Warehouse.at(spark, output)
    warehouse.create()
    ranks = RANKS.sound(RANKS.read(spark, source))
    warehouse[STG_RANKS].upsert(ranks.withColumn("load_no", lit(0)))
    warehouse.create()
    return warehouse.inventory()
