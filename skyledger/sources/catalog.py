"""Catalog entries that make stored tables available to SQL and BI tools."""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from skyledger.functions.expressions import quote_literal
from skyledger.schema import to_ddl

# A partition column value as a string. None represents the null partition, and also the only
# partition of an unpartitioned table.
Partition = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableState(NamedTuple):
    """The location of each partition as of a given write."""

    write_id: str
    locations: Mapping[Partition, str]


@dataclass(frozen=True)
class CatalogTable:
    """An external table over Parquet folders. Once created, it is only altered, never dropped.

    Catalog updates are atomic per partition. SQL readers always see complete, committed partitions,
    but may see a mix of old and new partitions during an update.
    """

    spark: SparkSession
    name: str
    columns: Mapping[str, str]
    partition_by: str | None

    def verify(self) -> str | None:
        """Return the table's write ID, or None if it is unregistered. Raise on a layout mismatch."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get("layout") != self._layout:
            raise ValueError(
                f"{self.name} exists and is not an external table of this layout"
            )
        return properties["write"]

    def update(
        self,
        target: TableState,
        previous: TableState | None,
        root: str,
        comment: str,
        quality: str,
    ) -> None:
        """Sync the catalog to ``target``, applying only the diff if it is still at ``previous``."""
        current_write_id = self.verify()
        if current_write_id == target.write_id:
            return
        # Create a new table under a staging name and rename it only once it is complete.
        name = self.name if current_write_id else f"{self.name}_{self._layout}"
        if not current_write_id:
            self.spark.sql(
                f"""
                CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.columns)}) USING parquet
                {f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""}
                LOCATION {quote_literal(root if self.partition_by else target.locations[None])}
                COMMENT {quote_literal(comment)}
                TBLPROPERTIES ('quality' = {quote_literal(quality)}, 'layout' = '{self._layout}')"""
            )
        if not self.partition_by:
            self._alter(name, f"SET LOCATION {quote_literal(target.locations[None])}")
        elif previous and current_write_id == previous.write_id:
            self._move_partitions(name, previous.locations, target.locations)
        else:
            partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            unknown_locations = {
                parse_partition_value(spec): "" for (spec,) in partition_rows
            }
            self._move_partitions(name, unknown_locations, target.locations)
        self._alter(name, f"SET TBLPROPERTIES ('write' = '{target.write_id}')")
        if not current_write_id:
            self._alter(name, f"RENAME TO {self.name}")
        self.spark.catalog.refreshTable(self.name)

    @property
    def _layout(self) -> str:
        return f"{zlib.crc32(repr((sorted(self.columns.items()), self.partition_by)).encode()):08x}"

    def _move_partitions(
        self, name: str, old: Mapping[Partition, str], new: Mapping[Partition, str]
    ) -> None:
        def format_spec(value: Partition) -> str:
            return f"PARTITION ({self.partition_by} = {quote_literal(value)})"

        if added := [
            f"{format_spec(key)} LOCATION {quote_literal(new[key])}"
            for key in new
            if key not in old
        ]:
            self._alter(name, f"ADD {' '.join(added)}")
        for key, location in new.items():
            if old.get(key, location) != location:
                self._alter(
                    name, f"{format_spec(key)} SET LOCATION {quote_literal(location)}"
                )
        if removed := [format_spec(key) for key in old if key not in new]:
            self._alter(name, f"DROP {', '.join(removed)}")

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {name} {clause}")


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database in the catalog if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_literal(location)}"
    )


def parse_partition_value(name: str) -> Partition:
    """Parse the partition value from a Hive-style ``column=value`` folder name."""
    value = name.partition("=")[2]
    return unquote(value) if value and value != _NULL_PARTITION else None
