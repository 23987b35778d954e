"""Queries that run the operators with production settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import quality, tables
from skyledger.llm.domains import DomainClassifier, classify, train_classifier
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.language import identify_languages, train_identifier
from skyledger.llm.mixing import (
    compute_domain_totals,
    sample_copy_counts,
    fit_sampling_rates,
    compute_max_feasible_targets,
)
from skyledger.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from skyledger.llm.sharding import assign_shards
from skyledger.llm.simhash import group_near_duplicates
from skyledger.llm.vocabularies import resolve_vocabulary_path
from skyledger.sources.scratch import materialize

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
EXCLUDED_DOMAINS = ("toxic", "low_quality")
MIXTURE_MAX_RATE = 1.0


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality filter result for its language and source."""
    docs_df = quality.add_text_counts(tables.documents(spark, data_dir))
    counts_df = docs_df.select(
        "doc_id", *quality.GROUP_COLUMNS, *quality.COUNT_COLUMNS, "base_failed"
    )
    return quality.assess_quality(counts_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_traits",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shuffled shards of equal row counts, with sizes and checksums."""
    docs_df = tables.documents(spark, data_dir).select("doc_id", "text")
    return assign_shards(docs_df, SHARDS).selectExpr(
        "doc_id",
        f"coalesce(octet_length(text), 0) + {RECORD_OVERHEAD_BYTES}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` of training for evaluation."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs_df = tables.documents(spark, data_dir).withColumn("held_out", is_held_out)
    identifier = train_identifier(docs_df.filter("NOT held_out"))
    return identify_languages(
        docs_df.select("doc_id", "held_out", "text"), identifier
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages_df = tables.pages(spark, data_dir).select("page_id", "url", "html")
    return extract_main_text(pages_df).drop("html")


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted domain, sampling rate and copy count in the training mix."""
    docs_df = tables.documents(spark, data_dir)
    classifier = train_corpus_classifier(docs_df, tables.labels(spark, data_dir))
    classified_df = classify(docs_df, classifier).select(
        "doc_id", "n_terms", "posteriors"
    )
    top_domain_index = F.expr("int(array_position(posteriors, array_max(posteriors)))")
    return balance_domains(classified_df, classifier.domains).select(
        "doc_id",
        "n_terms",
        F.element_at(F.lit(classifier.domains), top_domain_index).alias("domain"),
        F.array_max("posteriors").alias("posterior"),
        "rate",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(tables.documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(tables.documents(spark, data_dir))


def train_corpus_classifier(
    docs_df: DataFrame, labels_df: DataFrame
) -> DomainClassifier:
    """Train a domain classifier for toxic text, low-quality text and clean text per language."""
    domain_expr = """CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality'
        WHEN toxic = 0 AND quality = 1 THEN lang END AS domain"""
    distinct_labels_df = labels_df.select("doc_id", "quality", "toxic").distinct()
    domains_df = distinct_labels_df.join(
        docs_df.select("doc_id", "lang"), "doc_id"
    ).selectExpr("doc_id", domain_expr)
    return train_classifier(docs_df, domains_df)


def balance_domains(classified_df: DataFrame, domains: list[str]) -> DataFrame:
    """Add ``rate`` and ``copies`` for the largest clean mix that upweights low-resource languages.

    Excluded domains have a target of 0, and no document is repeated.
    """
    classified_df = materialize(classified_df)
    totals = compute_domain_totals(classified_df, domains)
    included_totals = {
        domain: total
        for domain, total in totals.items()
        if domain not in EXCLUDED_DOMAINS
    }
    targets = compute_max_feasible_targets(included_totals, MIXTURE_MAX_RATE)
    return sample_copy_counts(
        fit_sampling_rates(classified_df, domains, targets, max_rate=MIXTURE_MAX_RATE)
    )


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, replacing each chunk's ids with a checksum."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        docs_df, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    manifest_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return assign_chunks_to_sequences(manifest_df, SEQUENCE_TOKENS)
