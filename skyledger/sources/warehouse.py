"""Named Parquet tables with copy-on-write updates, committed by an atomic pointer swap.

Overwriting Parquet in place loses the table if the job fails midway, and prevents reading a
table while rewriting it. Instead, every write goes to a new folder, and a small pointer file then
records which folders make up the table::

    <root>/<table>/write=<id>/[<partition column>=<value>/]*.parquet
    <root>/<table>/_current.json

No data is deleted: unreferenced folders are left for a retention job to clean up. Concurrent
writers to the same table are not supported.
"""

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.expectations import Rules, count_rule_results
from skyledger.schema import to_ddl
from skyledger.sources import catalog
from skyledger.sources.catalog import Partition, parse_partition_value
from skyledger.sources.files import Folder

_POINTER_FILE = "_current.json"

# Hash table partitions into this many shuffle partitions to keep collisions rare. Adaptive query
# execution then coalesces the small ones and splits the large ones.
_REBALANCE_SLOTS = 512


@dataclass(frozen=True)
class Table:
    """A table definition: name, description and storage layout.

    ``sort_by`` orders the rows in each file. ``rules`` produce pass/fail counts on every write;
    they never drop a row. ``compression`` overrides the session's Parquet codec.
    """

    name: str
    quality: str
    comment: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rules: Rules = field(default_factory=dict)
    compression: str | None = None

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so that a write produces a few well-sized files per partition."""
        if not self.partition_by:
            return rows.hint("rebalance")
        return rows.hint("rebalance", _REBALANCE_SLOTS, self.partition_by)

    def unpartitioned(self) -> "Table":
        """Return an unpartitioned definition, for a small copy that is always fully overwritten."""
        return Table(self.name, self.quality, self.comment)


class PartitionMetadata(NamedTuple):
    """A partition's folder, the ID of the write that produced its rows, and its rule counts."""

    folder: str
    content_id: str
    passed: dict[str, int]
    failed: dict[str, int]


@dataclass(frozen=True)
class TableSnapshot:
    """A table's metadata as of its last write."""

    write_id: str
    quality: str
    columns: dict[str, str]
    partition_by: str | None
    parts: list[PartitionMetadata]
    notes: dict[str, Any]

    @property
    def partitions(self) -> dict[Partition, PartitionMetadata]:
        """Partition metadata keyed by partition value."""
        return {_partition_from_path(part.folder): part for part in self.parts}


class Warehouse:
    """Reads and writes the tables under one root folder.

    If ``database`` is set, each table accessed is also registered in the session's catalog for SQL
    queries. The catalog is synced after each write. If a job fails between the commit and the sync,
    the next job brings the catalog up to date.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.database = database
        self._last_read: dict[str, tuple[list[str], DataFrame]] = {}
        self._registered: dict[str, TableSnapshot] = {}
        self._catalog_lock = threading.Lock()

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write."""
        return _POINTER_FILE in Folder(self.spark, self._path(table))

    def current(self, table: Table) -> TableSnapshot:
        """Load the current snapshot and sync the catalog. The table must exist."""
        folder = Folder(self.spark, self._path(table))
        if _POINTER_FILE not in folder:
            raise FileNotFoundError(f"There is no table {table.name} in {self.root}")
        fields = json.loads(folder.read_text(_POINTER_FILE))
        snapshot = TableSnapshot(
            **fields | {"parts": [PartitionMetadata(*part) for part in fields["parts"]]}
        )
        self._update_catalog(table, snapshot)
        return snapshot

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the custom metadata from the last write, or an empty dict if there was none."""
        return self.current(table).notes if self.exists(table) else {}

    def rule_counts(self, table: Table) -> dict[str, tuple[int, int]]:
        """Return table-wide ``(passed, failed)`` row counts per rule, without scanning data."""
        parts = self.current(table).parts
        return {
            rule: (
                sum(p.passed[rule] for p in parts),
                sum(p.failed[rule] for p in parts),
            )
            for rule in table.rules
        }

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        snapshot = self.current(table)
        folders = [
            part.folder
            for partition, part in snapshot.partitions.items()
            if partitions is None or partition in partitions
        ]
        return self._read(table, snapshot.columns, folders)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        *,
        notes: Mapping[str, Any] | None = None,
        rebalance: bool = True,
        same_rows: bool = False,
    ) -> TableSnapshot:
        """Make ``rows`` the content of the table, or of the given partitions, in one step.

        A listed partition that gets no rows is left empty. ``notes`` are kept until the next write.
        Rows are shuffled into well-sized files, with large partitions split among tasks, unless
        ``rebalance`` is off because the caller has laid them out already. ``same_rows`` says that
        only the files change, so that nothing derived from them has to be rebuilt.
        """
        previous = self.current(table) if self.exists(table) else None
        previous_parts = previous.partitions if previous else {}
        columns = dict(rows.dtypes)
        retained_parts = []
        if previous and partitions is not None:
            if (previous.columns, previous.partition_by) != (
                columns,
                table.partition_by,
            ):
                raise ValueError(
                    f"The rows don't have the stored layout of {table.name}"
                )
            retained_parts = [
                part for key, part in previous_parts.items() if key not in partitions
            ]
        if self.database:
            self._entry(table, columns, table.partition_by).verify()

        write_id = f"w{uuid.uuid4().hex[:16]}"
        written = self._write(
            table, table.rebalanced(rows) if rebalance else rows, write_id
        )
        if partitions is not None and (unexpected := written.keys() - {*partitions}):
            raise ValueError(
                f"Rows for {table.name} lie outside the given partitions: {unexpected}"
            )
        parts = {
            key: PartitionMetadata(
                folder,
                previous_parts[key].content_id if same_rows else write_id,
                {},
                {},
            )
            for key, folder in written.items()
        }
        if table.rules:
            self._count_rules(table, columns, parts)

        layout = (table.quality, columns, table.partition_by)
        snapshot = TableSnapshot(
            write_id, *layout, [*retained_parts, *parts.values()], dict(notes or {})
        )
        Folder(self.spark, self._path(table)).write_text(
            _POINTER_FILE, json.dumps(asdict(snapshot))
        )
        self._update_catalog(table, snapshot)
        return snapshot

    def catalog_name(self, name: str) -> str:
        """Return the qualified name of a table or view in this warehouse's database."""
        if not self.database:
            raise ValueError(
                f"The warehouse at {self.root} was opened without a database"
            )
        return f"{self.database}.{name}"

    def _entry(
        self, table: Table, columns: Mapping[str, str], partition_by: str | None
    ) -> catalog.CatalogTable:
        return catalog.CatalogTable(
            self.spark, self.catalog_name(table.name), columns, partition_by
        )

    def _update_catalog(self, table: Table, snapshot: TableSnapshot) -> None:
        def to_table_state(source: TableSnapshot) -> catalog.TableState:
            paths = {
                key: self._path(table, part.folder)
                for key, part in source.partitions.items()
            }
            return catalog.TableState(source.write_id, paths)

        with self._catalog_lock:
            registered = self._registered.get(table.name)
            if not self.database or (
                registered and registered.write_id == snapshot.write_id
            ):
                return
            if not self._registered:
                catalog.create_database(
                    self.spark, self.database, f"{self.root}/_catalog"
                )
            entry = self._entry(table, snapshot.columns, snapshot.partition_by)
            previous = to_table_state(registered) if registered else None
            entry.update(
                to_table_state(snapshot),
                previous,
                self._path(table),
                table.comment,
                table.quality,
            )
            self._registered[table.name] = snapshot

    def _count_rules(
        self,
        table: Table,
        columns: Mapping[str, str],
        parts: Mapping[Partition, PartitionMetadata],
    ) -> None:
        rows = self._read(table, columns, [part.folder for part in parts.values()])
        group_by = ["_partition"] if table.partition_by else []
        rows = rows.selectExpr(
            "*", f"string({table.partition_by or 'NULL'}) AS _partition"
        )
        for result in count_rule_results(rows, table.rules, group_by).collect():
            part = parts[result["_partition"] if group_by else None]
            part.passed[result.rule], part.failed[result.rule] = (
                result.passed,
                result.failed,
            )

    def _path(self, table: Table, *segments: str) -> str:
        return "/".join([self.root, table.name, *segments])

    def _read(
        self, table: Table, columns: Mapping[str, str], folders: list[str]
    ) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs)
        # Written folders are immutable, so repeated reads can reuse the cached file listing.
        cached_folders, rows = self._last_read.get(table.name, (None, None))
        if cached_folders != folders:
            reader = self.spark.read.schema(to_ddl(columns)).option(
                "basePath", self._path(table)
            )
            paths = [self._path(table, folder) for folder in folders]
            rows = reader.parquet(*paths)
            self._last_read[table.name] = (folders, rows)
        return rows.selectExpr(*columns)

    def _write(
        self, table: Table, rows: DataFrame, write_id: str
    ) -> dict[Partition, str]:
        """Write to a new folder and return the relative path of each partition written."""
        partition_columns = [table.partition_by] if table.partition_by else []
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        folder = f"write={write_id}"
        writer = rows.write.partitionBy(*partition_columns)
        writer.parquet(self._path(table, folder), compression=table.compression)
        if not partition_columns:
            return {None: folder}
        names = Folder(self.spark, self._path(table, folder)).names()
        return {
            parse_partition_value(name): f"{folder}/{name}"
            for name in names
            if "=" in name
        }


def collect_partitions(rows: DataFrame, column: str) -> set[Partition]:
    """Collect the distinct partition values. ``column`` must be low-cardinality, e.g. a month."""
    return {
        value for (value,) in rows.selectExpr(f"string({column})").distinct().collect()
    }


def _partition_from_path(folder: str) -> Partition:
    return parse_partition_value(folder.partition("/")[2])
