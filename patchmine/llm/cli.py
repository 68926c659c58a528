"""CLI for the corpus operators: apply one to a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patchmine.llm import queries
from patchmine.llm.context_tree import DEFAULT_DEPTH, MAX_DEPTH
from patchmine.llm.lines import CorpusIncrement, drop_repeated_lines
from patchmine.session import get_session

COMMANDS = {
    "quality": queries.quality_verdicts,
    "lines": queries.deduplicated_lines,
    "near-duplicates": queries.near_duplicate_groups,
    "contamination": queries.benchmark_overlap,
    "packing": queries.packed_sequences,
    "sequences": queries.training_sequences,
    "licenses": queries.license_notices,
    "toxicity": queries.toxicity_scores,
    "language-model": queries.language_model_scores,
    "train-language-model": queries.trained_context_tree,
    "score-texts": queries.saved_model_scores,
    "urls": queries.url_verdicts,
    "archives": queries.archived_pages,
    "similar-vectors": queries.similar_vector_groups,
    "conversation-faults": queries.conversation_faults,
    "repair-conversations": queries.repaired_conversations,
    "runs": queries.collapsed_runs,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails without overwriting anything if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "output")
    )
    query(get_session("patchmine-corpus"), data_dir, **options).write.parquet(
        output_dir
    )


def _deduplicate_increment(
    spark: SparkSession, data_dir: str, index: str, name: str
) -> DataFrame:
    """Remove boilerplate lines from new documents, counting repeats across this and all earlier deliveries."""
    return drop_repeated_lines(
        queries.read_table(spark, data_dir, "documents"),
        delivery=CorpusIncrement(index, name),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patchmine.llm", description="Examine a text corpus before training on it."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in {**COMMANDS, "delivery": _deduplicate_increment}.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and the other inputs",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    subparsers.choices["urls"].add_argument(
        "--examples", help="Parquet table of url and blocked to learn from"
    )
    train_parser = subparsers.choices["train-language-model"]
    score_parser = subparsers.choices["score-texts"]
    train_parser.add_argument(
        "--depth",
        type=int,
        default=DEFAULT_DEPTH,
        help=f"bytes of context, up to {MAX_DEPTH}",
    )
    score_parser.add_argument(
        "--model", required=True, help="folder that train-language-model wrote"
    )
    delivery_parser = subparsers.choices["delivery"]
    delivery_parser.add_argument(
        "--index",
        required=True,
        help="folder of the line index, made by the first delivery",
    )
    delivery_parser.add_argument(
        "--name",
        required=True,
        help="name of this delivery, by which a rerun is recognised",
    )
    return parser
