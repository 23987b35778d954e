"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings tuned for flight data. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A report takes about 20 bytes in Parquet and 400 in memory, so input splits are kept small.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # Rebalanced writes produce one file of about 50 MB per shuffle partition of this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # A task reading one month sees hundreds of airports and thousands of routes. Above this
    # many groups, sketch aggregates fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # List ten years of monthly partitions on the driver, without launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Unlike the default INT96, this has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Build a session, applying recommended settings not already set by the cluster or builder."""
    spark = (builder or SparkSession.builder.appName("skyledger")).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
