"""Tests for running and chaining corpus jobs from the command line."""

import uuid
from datetime import datetime

import pytest

from skyledger.llm.cli import main
from skyledger.llm.vocabularies import make_token_counter, resolve_vocabulary_path
from skyledger.operators.frames import create_literal_df
from tests.llm.samples import documents, generate_text


@pytest.fixture
def stored(tmp_path):
    """A helper that writes a DataFrame to Parquet and returns its path."""

    def write_table(df):
        path = str(tmp_path / uuid.uuid4().hex)
        df.write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path, stored):
    """A helper that runs a CLI job on a DataFrame and returns its output."""

    def run_job(name, df, *options):
        output_path = str(tmp_path / uuid.uuid4().hex)
        main([name, stored(df), output_path, *map(str, options)], spark)
        return spark.read.parquet(output_path)

    return run_job


def test_extract_dedup_pack_shard_pipeline(spark, run):
    page_template = "<nav><a href='/'>Home</a></nav><article><p>{}</p></article>"
    rows = [(i, page_template.format(generate_text(i % 6))) for i in range(9)]
    deduplicated = run(
        "dedup",
        run("extract", create_literal_df(spark, rows, "doc_id long, html string")),
    )
    expected = {i: " ".join(generate_text(i).split()) for i in range(6)}
    assert {row.doc_id: row.text for row in deduplicated.collect()} == expected

    tokenizer_path = resolve_vocabulary_path("word_bpe_49k.json")
    sequences = run(
        "pack",
        deduplicated,
        "--tokenizer",
        tokenizer_path,
        "--window",
        128,
        "--end-id",
        1,
    )
    shards = run("shard", sequences, "--shards", 3, "--order", "sequence_id").collect()
    assert sorted(row.sequence_id for row in shards) == list(range(sequences.count()))
    assert {(row.shard, len(row.ids)) for row in shards} == {
        (0, 512),
        (1, 512),
        (2, 512),
    }
    assert {doc_id for row in shards for doc_id in row.doc_ids} == set(expected)


def test_quality_groups_unlabelled_texts_by_predicted_language(spark, run, stored):
    labelled = [
        (i, generate_text(i, lang=lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    training_path = stored(documents(spark, labelled))
    new_docs = documents(
        spark,
        enumerate(
            [generate_text("new"), generate_text("new", lang="bb"), "Kalo mita."]
        ),
    )
    predictions = run("language", new_docs.drop("lang"), "--training", training_path)
    rows = run("quality", predictions, "--by", "lang_pred").orderBy("doc_id").collect()
    assert [(row.lang_pred, row.kept) for row in rows] == [
        ("aa", 1),
        ("bb", 1),
        ("aa", 0),
    ]


def test_recount_updates_token_counts_incrementally(spark, run):
    ranks_path = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    text = generate_text(0, words=600)
    token_counts = run("count", documents(spark, [(0, text)]), "--ranks", ranks_path)
    edits = (
        "array(named_struct('start', 9, 'length', 4, 'replacement', ' new ')) AS edits"
    )
    [row] = run(
        "recount", token_counts.selectExpr("*", edits), "--ranks", ranks_path
    ).collect()
    assert (
        row.text == f"{text[:9]} new {text[13:]}"
        and row.reencoded_chars < len(text) / 10
    )
    assert row.n_tokens == make_token_counter(ranks_path.read_bytes())(row.text)


def test_screen_applies_blocklist_as_of_fetch_time(spark, run, stored):
    entry = ("spam", "example.org", datetime(2024, 6, 1), "block")
    schema = "list_name string, pattern string, dated_at timestamp, action string"
    fetches = [
        ("https://www.example.org/", datetime(2024, month, 1)) for month in (5, 7)
    ]
    captures = create_literal_df(spark, fetches, "url string, fetched_at timestamp")
    screened = run(
        "screen",
        captures,
        "--entries",
        stored(create_literal_df(spark, [entry], schema)),
    )
    assert [row.blocked for row in screened.orderBy("fetched_at").collect()] == [
        False,
        True,
    ]


def test_mix_meets_per_language_targets(spark, run, stored, capsys):
    rows = [
        (i, generate_text(i, lang=lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 100)
    ]
    docs = documents(spark, rows)
    labels_path = stored(docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))
    options = [
        "--labels",
        labels_path,
        "--max-rate",
        3,
        "--target",
        "aa=26000",
        "bb=6500",
    ]
    terms_by_lang = dict(
        run("mix", docs, *options).groupBy("lang").sum("n_terms").collect()
    )
    assert terms_by_lang == pytest.approx({"aa": 26_000, "bb": 6_500}, rel=0.2)
    assert "for a target of 26,000" in capsys.readouterr().out


def test_existing_output_is_not_overwritten(spark, stored):
    path = stored(documents(spark, [(0, "a")]))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["fingerprint", path, path], spark)
    assert spark.read.parquet(path).count() == 1
