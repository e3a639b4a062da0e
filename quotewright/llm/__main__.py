"""Run one operator on a data folder: ``python -m quotewright.llm NAME -d DATA -o OUTPUT``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.chat import format_records
from quotewright.llm.chat_layouts import to_json_records
from quotewright.llm.conversation_repair import repair_conversations
from quotewright.llm.corpus import read_table
from quotewright.llm.embeddings import link_embeddings
from quotewright.llm.fingerprints import fingerprint_texts
from quotewright.llm.html_text import extract_main_text
from quotewright.llm.lexical_index import LexicalIndex, build_index, add_pair_postings
from quotewright.llm.lexical_search import HITS, rank_documents, search
from quotewright.llm.licenses import scan_licenses
from quotewright.llm.mixing import compute_balanced_weights, mix_sources
from quotewright.llm.near_duplicates import near_duplicate_classes
from quotewright.llm.packing import assemble_sequences, pack_pieces
from quotewright.llm.quality import classify_quality
from quotewright.llm.quality_rules import apply_rules
from quotewright.llm.rule_tables import read_rules, rule_report
from quotewright.llm.substrings import remove_repeats
from quotewright.llm.tokens import tokenize_and_chunk
from quotewright.session import build_session
from quotewright.sources.formats import write_dataset

# Maps each command to its operator (run with default parameters) and its input tables.
OPERATORS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "extract-html": (extract_main_text, "pages"),
    "scan-licenses": (scan_licenses, "documents"),
    "apply-rules": (apply_rules, "documents"),
    "report-rules": (rule_report, "documents"),
    "classify-quality": (classify_quality, "documents", "labels"),
    "fingerprint": (fingerprint_texts, "documents"),
    "near-duplicates": (near_duplicate_classes, "documents"),
    "remove-repeats": (remove_repeats, "documents"),
    "link-embeddings": (link_embeddings, "embeddings"),
    "search": (rank_documents, "documents", "benchmark"),
    "repair-chats": (repair_conversations, "conversations"),
    "format-chats": (
        lambda df: format_records(to_json_records(df, F.col("turn"))),
        "conversations",
    ),
    "mix": (
        lambda docs: mix_sources(docs, compute_balanced_weights(docs)),
        "documents",
    ),
    "pack": (
        lambda docs: assemble_sequences(pack_pieces(tokenize_and_chunk(docs))),
        "documents",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected operator and write its result as Parquet."""
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(f"quotewright {options.name}"), options)


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "-d", "--data", required=True, help="folder with tables as NAME.parquet"
    )
    common.add_argument(
        "-o", "--output", required=True, help="output folder; created if missing"
    )
    parser = ArgumentParser(
        prog="quotewright.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    handlers = dict.fromkeys(OPERATORS, _run_operator) | {
        "index": _run_indexing,
        "search-index": _run_search,
    }
    commands = {
        name: subparsers.add_parser(name, parents=[common]) for name in handlers
    }
    for name, command in commands.items():
        command.set_defaults(run=handlers[name], rules=None)
    for name in ("apply-rules", "report-rules"):
        commands[name].add_argument(
            "--rules", help="CSV file that replaces the standard rules"
        )
    commands["index"].add_argument(
        "--log", help="table of past queries, for lists of term pairs"
    )
    search_parser = commands["search-index"]
    search_parser.add_argument(
        "--index", required=True, help="folder that the index command wrote"
    )
    search_parser.add_argument(
        "--queries", default="benchmark", help="table of item_id and text"
    )
    search_parser.add_argument(
        "--hits", type=int, default=HITS, help="documents per query"
    )
    return parser


def _run_operator(spark: SparkSession, options: Namespace) -> None:
    operator, *tables = OPERATORS[options.name]
    if options.rules:
        operator = partial(operator, rules=read_rules(spark, options.rules))
    write_dataset(
        operator(*map(partial(read_table, spark, options.data), tables)), options.output
    )


def _run_indexing(spark: SparkSession, options: Namespace) -> None:
    index = build_index(read_table(spark, options.data, "documents"))
    if options.log:
        index = add_pair_postings(index, read_table(spark, options.data, options.log))
    index.write(options.output)


def _run_search(spark: SparkSession, options: Namespace) -> None:
    index = LexicalIndex.read(spark, options.index)
    queries = read_table(spark, options.data, options.queries)
    write_dataset(search(index, queries, options.hits), options.output)


if __name__ == "__main__":
    main()
