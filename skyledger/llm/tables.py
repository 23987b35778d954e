"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))
