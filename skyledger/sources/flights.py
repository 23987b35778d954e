"""Read flight reports from Parquet using the declared schema, and add lineage columns.

Columns are matched by name, regardless of case or position. Extra columns are never read and
missing ones are null. Large reads reduce the session's task size: see ``tune_parallelism``.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import REPORT_COLUMNS, to_ddl
from skyledger.sources.files import Folder
from skyledger.tasks import tune_parallelism

# Optional metadata columns added by the landing process.
_LANDING_COLUMNS = {
    "folder_year": "int",
    "folder_month": "int",
    "file_name": "string",
    "landed_at": "timestamp",
}
_DELIVERY_SCHEMA = to_ddl(REPORT_COLUMNS | _LANDING_COLUMNS)

# For each declared type, the stored types that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "string": {"string"},
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "double": {"tinyint", "smallint", "int", "float", "double"},
}


def read_deliveries(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    """Read landed reports with ``source_file``, ``ingestion_time`` and landing partition columns.

    ``path`` is a file, a folder or the root of a ``year=YYYY/month=MM`` tree; with ``year``, only
    that year's folders are listed. Lineage recorded in the rows by the landing process is preserved.
    Otherwise it comes from the file's path and modification time, so reloads are deterministic.
    """
    folder = path if year is None else f"{path}/year={year}"
    reader = spark.read.schema(_DELIVERY_SCHEMA)
    return _with_lineage(
        tune_parallelism(reader.parquet(folder, recursiveFileLookup=True))
    )


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the same rows as ``read_deliveries``, picking up new files as they land."""
    if Folder(spark, path).names():
        tune_parallelism(
            spark.read.schema(_DELIVERY_SCHEMA).parquet(path, recursiveFileLookup=True)
        )
    # By default Spark skips a file that is over a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _with_lineage(
        reader.schema(_DELIVERY_SCHEMA).parquet(path, recursiveFileLookup=True)
    )


def landed_years(spark: SparkSession, landing_root: str) -> list[int]:
    """Return the sorted years that have a partition folder under ``landing_root``."""
    names = Folder(spark, landing_root).names()
    return sorted(
        int(name.removeprefix("year=")) for name in names if name.startswith("year=")
    )


def read_flight_files(
    spark: SparkSession, path: str, load_time: datetime | None = None
) -> DataFrame:
    """Read reports from any publisher's files, adding the source path and a single load time.

    An incompatible column type raises ``TypeError`` here if it is in the file Spark samples for
    schema inference. In any other file it fails the scan, with an error naming the file and column.
    """
    for name, stored in spark.read.parquet(path).dtypes:
        declared = REPORT_COLUMNS.get(name.lower())
        if declared and stored != "void" and stored not in _COMPATIBLE_TYPES[declared]:
            raise TypeError(
                f"{path} stores {name} as {stored}, but it is declared as {declared}"
            )
    reports = tune_parallelism(spark.read.schema(to_ddl(REPORT_COLUMNS)).parquet(path))
    with_source = reports.selectExpr(
        *REPORT_COLUMNS, "_metadata.file_path AS source_file"
    )
    return with_source.withColumn(
        "ingestion_time", F.lit(load_time or datetime.now(timezone.utc))
    )


def _with_lineage(df: DataFrame) -> DataFrame:
    def build_partition_expr(level: str) -> str:
        from_path = f"regexp_extract(_metadata.file_path, '/(folder_)?{level}=([0-9]{{1,4}})/', 2)"
        return (
            f"coalesce(folder_{level}, int(nullif({from_path}, ''))) AS folder_{level}"
        )

    return df.selectExpr(
        *REPORT_COLUMNS,
        "coalesce(file_name, _metadata.file_path) AS source_file",
        "coalesce(landed_at, _metadata.file_modification_time) AS ingestion_time",
        build_partition_expr("year"),
        build_partition_expr("month"),
    )
