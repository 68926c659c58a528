"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input schema, including any extra columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from patchmine.llm.decontamination import drop_contaminated
from patchmine.llm.lines import drop_repeated_lines
from patchmine.llm.near_duplicates import drop_near_duplicates
from patchmine.llm.packing import assemble_sequences
from patchmine.llm.quality import drop_low_quality
from patchmine.llm.queries import packing_plan, read_table, token_pieces
from patchmine.session import get_session
from patchmine.sources.scratch import create_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last, and drop documents left empty."""
    return drop_repeated_lines(docs, min_length=40, min_documents=5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates or duplicate rows. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written to ``<output_dir>/<stage>.parquet``, which must not already exist, and read back
    for the next stage. Without ``output_dir``, outputs stay in the shared checkpoint directory until the application ends.
    """
    output_dir = output_dir or create_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline, assemble token ids according to the packing plan, and write ``sequences.parquet``."""
    placements = run(spark, sf_dir, output_dir)
    chunks = token_pieces(read_table(spark, output_dir, STAGES[-2][0]))
    assemble_sequences(chunks, placements).write.parquet(
        f"{output_dir}/sequences.parquet"
    )
    return read_table(spark, output_dir, "sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result of each stage and for the sequences",
    )
    options = parser.parse_args()
    write_sequences(get_session("corpus-pipeline"), options.data, options.output)
