"""Publish gold to a serving store that dashboards can read independently of the pipeline.

The store is a plain directory that requires no server or catalog::

    staging/<table>/*.parquet
    analytics/<table>/*.parquet     current snapshot only, for any Parquet reader
    reporting/<view>.sql
"""

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import quote_literal
from skyledger.plans.gold import GOLD_TABLES, find_stale_periods
from skyledger.plans.incremental import update_gold
from skyledger.plans.reporting import MONTHLY_TREND, VIEWS, monthly_trend
from skyledger.plans.silver import SILVER, build_silver_warehouse
from skyledger.queries import query
from skyledger.session import map_concurrently
from skyledger.sources import catalog, scratch
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Table, Warehouse

SERVED_TABLES = (MONTHLY_TREND, *GOLD_TABLES)

# Placeholder for the analytics database in stored view SQL, since its name varies by reader.
_ANALYTICS = "${analytics}"


class ServingStore:
    """The staging, analytics and reporting layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "serving"):
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.name = name

    def path(self, layer: str, table: Table) -> str:
        """Return the directory containing a table's current data."""
        return f"{self.root}/{layer}/{table.name}"

    def replace(self, layer: str, table: Table, rows: DataFrame) -> None:
        """Write ``rows`` to a temporary directory and swap it in. The old files are retained."""
        swap_prefix = f"_{table.name}-{time.time_ns()}"
        rows.hint("rebalance").write.parquet(f"{self.root}/{layer}/{swap_prefix}-new")
        layer_dir = Folder(self.spark, f"{self.root}/{layer}")
        if table.name in layer_dir:
            layer_dir.rename(table.name, f"{swap_prefix}-old")
        layer_dir.rename(f"{swap_prefix}-new", table.name)

    def open(self) -> None:
        """Register all tables and views in this session, under ``<name>_<layer>`` databases."""
        for layer in ("staging", "analytics", "reporting"):
            catalog.create_database(
                self.spark, f"{self.name}_{layer}", f"{self.root}/_catalog"
            )
        tables = [
            (layer, table)
            for layer in ("staging", "analytics")
            for table in SERVED_TABLES
        ]
        map_concurrently(self.spark, lambda pair: self._register(*pair), tables)
        view_dir = Folder(self.spark, f"{self.root}/reporting")
        for view, _, suffix in (file.partition(".") for file in view_dir.names()):
            if suffix == "sql":
                sql = view_dir.read_text(f"{view}.sql").replace(
                    _ANALYTICS, f"{self.name}_analytics"
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.name}_reporting.{view} AS {sql}"
                )

    def _register(self, layer: str, table: Table) -> None:
        self._finish_swap(layer, table)
        name = f"{self.name}_{layer}.{table.name}"
        location = quote_literal(self.path(layer, table))
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            self.spark.catalog.refreshTable(name)
        else:
            clauses = f"LOCATION {location} COMMENT {quote_literal(table.comment)}"
            self.spark.sql(f"CREATE TABLE {name} USING parquet {clauses}")

    def _finish_swap(self, layer: str, table: Table) -> None:
        """Complete a directory swap that was interrupted between its two renames."""
        layer_dir = Folder(self.spark, f"{self.root}/{layer}")
        if table.name not in layer_dir:
            versions = [
                name for name in layer_dir.names() if name.startswith(f"_{table.name}-")
            ]
            if prefixes := [
                name.removesuffix("old") for name in versions if name.endswith("-old")
            ]:
                layer_dir.rename(f"{prefixes[-1]}new", table.name)


def publish_to_serving(warehouse: Warehouse, store: ServingStore) -> None:
    """Stage gold and the monthly trend, promote them to analytics, and write the view definitions.

    Dashboards see no changes until every table is staged. Each step overwrites its output, so
    reruns and retries are idempotent. Raises ``ValueError`` if gold is stale, because the trend is
    computed from silver and would be inconsistent with it.
    """
    if stale := [
        table.name for table in GOLD_TABLES if find_stale_periods(warehouse, table)
    ]:
        raise ValueError(
            f"Update gold before delivering it; behind silver: {', '.join(stale)}"
        )

    def stage_table(table: Table) -> None:
        is_trend = table is MONTHLY_TREND
        df = (
            monthly_trend(warehouse.read(SILVER)) if is_trend else warehouse.read(table)
        )
        store.replace("staging", table, df)

    def promote_table(table: Table) -> None:
        store.replace(
            "analytics", table, store.spark.read.parquet(store.path("staging", table))
        )

    map_concurrently(store.spark, stage_table, SERVED_TABLES)
    map_concurrently(store.spark, promote_table, SERVED_TABLES)
    view_dir = Folder(store.spark, f"{store.root}/reporting")
    for view in VIEWS:
        view_dir.write_text(f"{view.name}.sql", view.statement(_ANALYTICS))
    store.open()


def describe_store(store: ServingStore) -> DataFrame:
    """Return the row count of each published gold table and view in an open store."""
    objects_by_layer = {
        "staging": GOLD_TABLES,
        "analytics": GOLD_TABLES,
        "reporting": VIEWS,
    }
    counts = [
        store.spark.table(f"{store.name}_{layer}.{obj.name}").selectExpr(
            f"{quote_literal(layer)} AS layer",
            f"{quote_literal(obj.name)} AS object_name",
            "count(*) AS row_count",
        )
        for layer, objects in objects_by_layer.items()
        for obj in objects
    ]
    return reduce(DataFrame.unionByName, counts)


@query
def export_serving(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build gold and publish it to a serving store twice: an initial load, then an overwrite.

    Returns the row count of each staging table, analytics table and view, as seen by a separate
    reader given only the ``target`` directory.
    """
    warehouse = build_silver_warehouse(spark, data_dir)
    update_gold(warehouse)
    store = ServingStore(spark, target or scratch.new_folder(spark), warehouse.database)
    publish_to_serving(warehouse, store)
    publish_to_serving(warehouse, store)
    reader = ServingStore(spark, store.root, f"{store.name}_reader")
    reader.open()
    return describe_store(reader)
