"""Readers for the five input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.airports import read_airport_list
from skyledger.sources.flights import read_deliveries, read_flight_files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight reports delivered so far, with lineage columns."""
    return read_deliveries(spark, table_path(data_dir, "flight_reports"))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental deliveries: new flights, late-arriving reports and corrections."""
    return read_deliveries(spark, table_path(data_dir, "flight_updates"))


def read_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the reports and the updates."""
    return reports(spark, data_dir).unionByName(updates(spark, data_dir))


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a second publisher's extracts of selected months using the declared schema."""
    return read_flight_files(spark, table_path(data_dir, "flight_extracts"))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current raw airport list."""
    return read_airport_list(spark, table_path(data_dir, "airports"), "parquet")


def airport_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next version of the airport list as ``file_name`` and ``body`` per JSON file."""
    reader = spark.read.schema("file_name string, body string")
    return reader.parquet(table_path(data_dir, "airport_documents"))
