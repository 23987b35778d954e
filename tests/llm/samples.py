"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random

from skyledger.operators.frames import create_literal_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ru", "ne", "sho", "pi"],
    "bb": ["eng", "sch", "ber", "ück", "tz", "ein", "ung", "der"],
    "cc": ["oué", "aux", "qui", "éle", "oir", "eau", "vè", "ça"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 + 34 = 46 !!",
    "no\u00a0break\u2003space\x1cand\x85next line",
    "ÄÖÜ İstanbul ΟΔΟΣ straße e\u0301 \u0301x ǅ",
    "😀😀 漢字かな 𝒜𝒷𝒸 🙂",
    "it's they'll we'd 'tis <|endoftext|> x\x00y",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a b c d e a b c d e f # $ % & | < > *",
    "x" * 3000,
]

# Intermediate column names, output column names in a different case, and names that need quoting.
CLASHING_NAMES = (
    "record mark shift thresholds scope trait value identity order copy node terms features odds "
    "rank label fitted cell tokens number run size match count partition limits word_length"
).split() + ["with.dot", "with space"]


def generate_text(seed, words=120, lang="aa"):
    """Generate deterministic text from synthetic words, one twelve-word sentence per line."""
    rng = random.Random(f"{lang}{seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENT_COLUMNS).coalesce(3)


def edge_case_rows():
    """Return regular documents, edge-case texts, one very long text, duplicate rows and IDs, and nulls."""
    rows = [
        (i, generate_text(i, lang=lang), lang, "web")
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [(100 + i, text, "aa", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(200, generate_text(200, words=70_000), "aa", "web"), rows[0], rows[0]]
    rows += [
        (1, generate_text("other"), "aa", "web"),
        (-5, generate_text(2), None, None),
    ]
    return [
        *rows,
        (None, generate_text("anonymous"), "aa", None),
        (None, None, None, None),
    ]


def with_clashing_columns(df):
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_NAMES))


def assert_columns_preserved(result_rows):
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    assert result_rows
    assert all(row[name] == name for row in result_rows for name in CLASHING_NAMES)
