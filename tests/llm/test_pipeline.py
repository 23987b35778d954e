"""Tests that each pipeline stage keeps and drops the expected rows, including edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.operators.frames import create_literal_df
from skyledger.sources.scratch import materialize
from tests.llm import samples

LABEL_COLUMNS = "doc_id long, quality int, toxic int"


def test_each_stage_filters_rows_and_preserves_schema(spark, tmp_path):
    # "grr" and "bah" are placeholders for toxic terms.
    toxic_rows = [
        (300 + i, samples.generate_text(300 + i) + " grr bah", "aa", "web")
        for i in range(12)
    ]
    low_quality_row = (
        400,
        samples.generate_text(400).replace(" ", "### "),
        "aa",
        "web",
    )
    unknown_lang_row = (401, samples.generate_text(401, lang="cc"), None, "web")
    docs = samples.documents(
        spark,
        [*samples.edge_case_rows(), *toxic_rows, low_quality_row, unknown_lang_row],
    )
    clashing_columns = {
        name: F.lit("own") for name in ("score", "rejected", "kept", "n_words", "rate")
    }
    docs = materialize(
        samples.with_clashing_columns(docs).withColumns(clashing_columns)
    )
    labels = [(i, 1, 0) for i in range(2, 60)] + [(row[0], 1, 1) for row in toxic_rows]
    labels += [(None, 1, 0), (200, 1, 0), (2, None, None)]
    create_literal_df(spark, labels, LABEL_COLUMNS).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    df, ids_by_stage = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, str(tmp_path)))
        assert df.dtypes == docs.dtypes
        samples.assert_columns_preserved(output_rows := df.collect())
        assert all(
            row[column] == "own" and row.lang
            for row in output_rows
            for column in clashing_columns
        )
        ids_by_stage[name] = sorted(
            -99 if row.doc_id is None else row.doc_id for row in output_rows
        )

    valid_ids = sorted([-99, -5, 0, 0, 1, *range(60), 200, *range(300, 312)])
    assert [i for i in ids_by_stage["language_id"] if not 103 <= i < 200] == [
        *valid_ids,
        400,
    ]
    assert ids_by_stage["quality_rules"] == valid_ids
    assert ids_by_stage["simhash_near_dedup"] == sorted(
        [0, *(i for i in valid_ids if i not in (0, 2))]
    )
    assert (
        10
        < len(ids_by_stage["mixing"])
        < len(ids_by_stage["simhash_near_dedup"]) - len(toxic_rows)
    )
    assert max(ids_by_stage["mixing"]) < 300
    first_chunks_df = corpus_pipeline.pack_sequences(spark, df, str(tmp_path)).filter(
        "start = 0"
    )
    assert (
        sorted(row.doc_id for row in first_chunks_df.fillna(-99).collect())
        == ids_by_stage["mixing"]
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["empty", "all null"]
)
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    samples.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_df(spark, [], LABEL_COLUMNS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
