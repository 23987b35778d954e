"""Scratch space on shared storage, so intermediate data survives executor loss."""

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Warehouse

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/skyledger_{uuid.uuid4().hex}"


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse, with a catalog database named after its folder."""
    root = new_folder(spark)
    return Warehouse(spark, root, database=root.rpartition("/")[2])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to the shared folder and reading it back.

    This truncates lineage like a checkpoint, and also gives the planner accurate size statistics.
    """
    return IterationCheckpointer().store(df)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, invalidating its DataFrame."""
        spark = df.sparkSession
        folder = new_folder(spark)
        df.write.parquet(folder)
        if self._latest:
            Folder(spark, self._latest).discard()
        self._latest = folder
        return spark.read.schema(df.schema).parquet(folder)


@functools.cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="skyledger-")
