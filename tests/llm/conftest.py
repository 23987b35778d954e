"""Corpus fixtures shared across test modules."""

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """``samples.edge_case_rows`` as a Parquet table, with extra columns to test name collisions."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    samples.with_clashing_columns(
        samples.documents(spark, samples.edge_case_rows())
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty documents table."""
    return samples.documents(spark, [])
