"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import quality, tables
from skyledger.llm.domains import classify
from skyledger.llm.language import identify_languages, train_identifier
from skyledger.llm.mixing import resample
from skyledger.llm.queries import (
    balance_domains,
    train_corpus_classifier,
    build_packing_manifest,
)
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.sources.scratch import materialize

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus languages and set ``lang`` to the predicted language.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    training but still get a prediction.
    """
    identified = identify_languages(
        _alias_passthrough_columns(docs), train_identifier(docs)
    )
    return _restore_input_columns(
        docs, identified.filter("NOT rejected").withColumn("lang", F.col("lang_pred"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are very short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and duplicate
    rows are kept or dropped together.
    """
    return _restore_input_columns(
        docs,
        quality.assess_quality(
            quality.add_text_counts(_alias_passthrough_columns(docs))
        ).filter("kept"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null ids sort last, and identical rows collapse to one. Null and blank texts form one group.
    """
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to upweight low-resource languages and downweight toxic text.

    Null and blank texts are dropped, and no row is oversampled. If there are no usable labels, all
    remaining rows are kept.
    """
    classifier = train_corpus_classifier(docs, tables.labels(spark, sf_dir))
    return _restore_input_columns(
        docs,
        resample(
            balance_domains(
                classify(_alias_passthrough_columns(docs), classifier),
                classifier.domains,
            )
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences and return the packing manifest.

    A null or empty text yields a single end token. Duplicate rows are packed once per occurrence.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on the documents in ``sf_dir``, materializing its output to shared storage."""
    df = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in _OPERATOR_INPUT_COLUMNS else f"carried_{index}"
            for index, name in columns
        )
    )


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Select the input columns from ``result`` and restore their original names."""
    return result.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
