"""Arrow batch size limit that bounds memory use when passing text to Python workers."""

from pyspark.sql import SparkSession

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024**2


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Does not affect results.

    Each batch is copied several times off-heap. With Spark's default batch size, these copies can
    use hundreds of megabytes per core when processing documents.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _MAX_BATCH_BYTES)
