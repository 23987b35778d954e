"""Read the airport list from Parquet or multi-line JSON documents."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import AIRPORT_COLUMNS, to_ddl

log = logging.getLogger(__name__)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def read_airport_list(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read raw entries as ``parquet`` or ``json``, inferred from file extensions by default."""
    if file_format is None:
        files = spark.read.text(path).inputFiles()
        file_format = (
            "parquet" if all(name.endswith(".parquet") for name in files) else "json"
        )
    if file_format == "parquet":
        return spark.read.schema(to_ddl(AIRPORT_COLUMNS)).parquet(path)
    documents = read_documents(spark, path)
    warn_of_malformed(documents)
    return parse_document_entries(documents)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file at ``path`` as one row of ``file_name`` and ``body``."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr("_metadata.file_name AS file_name", "value AS body")


def parse_document_entries(documents: DataFrame) -> DataFrame:
    """Return ``file_name`` and the declared fields for each entry in the well-formed documents.

    A document holds an array of objects or a single object. Non-object array elements are ignored.
    """
    entries = _split_entries(documents).selectExpr(
        "file_name", "explode(entries) AS entry"
    )
    parsed = entries.withColumn("entry", F.from_json("entry", to_ddl(AIRPORT_COLUMNS)))
    return parsed.selectExpr("file_name", "entry.*")


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return the ``is_malformed`` flag and entry count for each document."""
    return _split_entries(documents).selectExpr(
        "file_name",
        "entries IS NULL AS is_malformed",
        "bigint(coalesce(array_size(entries), 0)) AS entries",
    )


def warn_of_malformed(documents: DataFrame) -> None:
    """Log a warning for each document that is skipped because it cannot be parsed."""
    malformed = describe_documents(documents).filter("is_malformed").select("file_name")
    for (file_name,) in malformed.toLocalIterator():
        log.warning("Skipping malformed airport document %s", file_name)


def _split_entries(documents: DataFrame) -> DataFrame:
    """Split ``body`` into ``entries``, an array of JSON object strings (null if malformed)."""

    def parse_json_array(json_array: Column) -> Column:
        return F.from_json(json_array, "array<string>", _STRICT_JSON)

    body = F.expr(r"trim(LEADING '\uFEFF' FROM body)")
    # Spark's parser ignores text after the first value, so wrap the body in an array with a sentinel
    # it cannot contain (its own hash). The sentinel is second only if the body is one complete value.
    sentinel = F.sha2(body, 256)
    is_single_value = (
        F.get(parse_json_array(F.format_string('[%s,"%s"]', body, sentinel)), 1)
        == sentinel
    )
    wrapped_object = F.when(body.rlike(r"^\s*\{"), F.format_string("[%s]", body))
    json_array = F.when(body.rlike(r"^\s*\["), body).otherwise(wrapped_object)
    # A string containing JSON would look like an object, so blank out strings to detect the types.
    masked = F.regexp_replace(json_array, _JSON_STRING, '""')
    pairs = F.arrays_zip(
        parse_json_array(json_array).alias("text"),
        parse_json_array(masked).alias("kind"),
    )
    objects = F.filter(pairs, lambda pair: pair["kind"].startswith("{"))["text"]
    return documents.select(
        "file_name", F.when(is_single_value, objects).alias("entries")
    )
