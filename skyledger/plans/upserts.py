"""Upsert rows into a stored table while avoiding a shuffle of the unchanged rows."""

from collections.abc import Collection, Mapping
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame

from skyledger.operators.joins import fits_broadcast, null_safe_join, split_by_keys
from skyledger.sources.warehouse import Partition, Table, Warehouse
from skyledger.tasks import rewriting


def replace_rows(
    warehouse: Warehouse,
    table: Table,
    partitions: Collection[Partition],
    removed_keys: DataFrame,
    added: DataFrame,
    notes: Mapping[str, Any] | None = None,
    laid_out: bool = False,
) -> None:
    """Delete rows matching ``removed_keys`` and insert ``added`` within the given partitions.

    Retained rows are rewritten without a shuffle. If the key set is too large to broadcast, only
    candidate matches are shuffled. ``added`` is rebalanced unless ``laid_out`` indicates that it
    is already partitioned for writing. The table is created if it does not exist.
    """
    output = added if laid_out else table.rebalanced(added)
    task_sizing = nullcontext()
    if warehouse.exists(table):
        if not partitions:
            return
        if warehouse.current(table).partitions.keys() & set(partitions):
            existing = warehouse.read(table, partitions)
            join_key = removed_keys.columns
            if fits_broadcast(removed_keys):
                retained = null_safe_join(
                    existing, removed_keys.hint("broadcast"), join_key, "anti"
                )
            else:
                candidates, unaffected = split_by_keys(existing, removed_keys)
                unmatched = null_safe_join(
                    candidates, removed_keys.hint("merge"), join_key, "anti"
                )
                retained = unaffected.unionByName(table.rebalanced(unmatched))
            output = output.unionByName(retained)
            task_sizing = rewriting(output.sparkSession, existing)
    with task_sizing:
        warehouse.replace(table, output, partitions, notes=notes, rebalance=False)
