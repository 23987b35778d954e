"""The corpus jobs on the command line. Each reads a Parquet table and writes a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    mixing,
    packing,
    quality,
    queries,
    sharding,
    simhash,
    token_counts,
)
from skyledger.llm.domains import classify
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.fingerprints import add_fingerprints
from skyledger.llm.language import identify_languages, train_identifier
from skyledger.llm.url_filters import screen_captures
from skyledger.session import build_session
from skyledger.sources.scratch import materialize


def _screen(captures: DataFrame, args: argparse.Namespace) -> None:
    """Say of each url and fetched_at whether the dated lists blocked it at that time."""
    entries = captures.sparkSession.read.parquet(args.entries)
    screen_captures(captures, entries).write.parquet(args.output)


def _extract(pages: DataFrame, args: argparse.Namespace) -> None:
    """Replace each page's html by the text of its article."""
    extract_main_text(pages).drop("html").write.parquet(args.output)


def _language(docs: DataFrame, args: argparse.Namespace) -> None:
    """Predict each text's language, and mark those that are in none of the learned ones."""
    labelled = docs.sparkSession.read.parquet(args.training) if args.training else docs
    identify_languages(docs, train_identifier(labelled)).write.parquet(args.output)


def _quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Say of each text whether it is normal for its group, and if not, in which traits."""
    quality.assess_quality(quality.add_text_counts(docs), args.by).write.parquet(
        args.output
    )


def _dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    kept = simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)
    kept.write.parquet(args.output)


def _fingerprint(docs: DataFrame, args: argparse.Namespace) -> None:
    """Add a fingerprint that is equal for the same paragraphs in any order."""
    add_fingerprints(docs).write.parquet(args.output)


def _count(docs: DataFrame, args: argparse.Namespace) -> None:
    """Count each text's tokens, and store the tree that later edits update."""
    token_counts.count_tokens(docs, args.ranks).write.parquet(args.output)


def _recount(counted: DataFrame, args: argparse.Namespace) -> None:
    """Apply the edits column of counted texts, encoding only what they touch."""
    token_counts.apply_edits(counted, args.ranks).drop("edits").write.parquet(
        args.output
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> None:
    """Sample documents to meet token targets by domain, and print how near each one comes."""
    classifier = queries.train_corpus_classifier(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    domains = classifier.domains
    targets = dict(args.target)
    if not targets.keys() <= set(domains):
        raise SystemExit(f"The labels give only these domains: {', '.join(domains)}")
    classified = materialize(classify(docs, classifier))
    rated = mixing.fit_sampling_rates(
        classified, domains, targets, max_rate=args.max_rate
    )
    drawn = mixing.sample_copy_counts(rated, args.seed)
    mixing.resample(drawn).write.parquet(args.output)
    for domain, tokens in mixing.compute_domain_totals(
        drawn, domains, "copies * n_terms"
    ).items():
        print(
            f"{domain}: {tokens:,.0f} tokens drawn for a target of {targets.get(domain, 0):,.0f}"
        )


def _pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize the texts and pack their ids into sequences of one length."""
    pieces = packing.tokenize_and_chunk(docs, args.tokenizer, args.window, args.end_id)
    placed = packing.assign_chunks_to_sequences(pieces, args.window)
    packing.build_sequences(placed, args.window, args.pad_id).write.parquet(args.output)


def _shard(rows: DataFrame, args: argparse.Namespace) -> None:
    """Shuffle the rows reproducibly into shards of equal row counts."""
    assigned = sharding.assign_shards(rows, args.shards, args.seed, args.order)
    sharding.write_shards(assigned, args.output)


def _target(text: str) -> tuple[str, float]:
    domain, tokens = text.rsplit("=", 1)
    return domain, float(tokens)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> Callable:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("input", help="a Parquet file or folder")
        sub.add_argument("output", help="a folder that does not exist yet")
        return sub.add_argument

    option = command(_screen)
    option(
        "--entries",
        required=True,
        help="table of list_name, pattern, dated_at and action",
    )
    command(_extract)
    option = command(_language)
    option(
        "--training", help="table of text and lang to learn from; by default the input"
    )
    option = command(_quality)
    option(
        "--by",
        nargs="*",
        default=quality.GROUP_COLUMNS,
        help="grouping columns, widest first",
    )
    option = command(_dedup)
    option("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    option(
        "--max-distance",
        type=int,
        default=simhash.MAX_HAMMING_DISTANCE,
        help="in bits of 64",
    )
    command(_fingerprint)
    for job in (_count, _recount):
        option = command(job)
        option("--ranks", required=True, help="a byte-level BPE rank file")
    option = command(_mix)
    option("--labels", required=True, help="table of doc_id, quality and toxic")
    option("--target", required=True, nargs="+", type=_target, metavar="DOMAIN=TOKENS")
    option(
        "--max-rate", type=float, default=1.0, help="how often a document may be used"
    )
    option("--seed", type=int, default=0)
    option = command(_pack)
    option("--tokenizer", required=True, help="a tokenizer's JSON file")
    option(
        "--window",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="tokens per sequence",
    )
    option("--end-id", type=int, required=True, help="the id that ends each document")
    option("--pad-id", type=int, default=0)
    option = command(_shard)
    option("--shards", type=int, required=True)
    option(
        "--order",
        nargs="+",
        help="columns that tell rows apart; by default doc_id and text",
    )
    option("--seed", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, by default that of the process."""
    args = _build_parser().parse_args(argv)
    args.run((spark or build_session()).read.parquet(args.input), args)
