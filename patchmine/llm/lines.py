"""Remove boilerplate lines shared by many documents, such as menus, footers and notices.

Uses only built-in Spark functions. Lines are shuffled as hashes. The texts are read twice, once to hash their lines
and once to remove duplicates, and are shuffled only if the list of lines to drop is too large to broadcast.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from patchmine.llm.documents import ascii_lower, doc_id, text_hash
from patchmine.llm.joins import broadcast_if_small, skew_aware_join, join_verdicts
from patchmine.llm.line_index import LINE_HASH_COLUMNS, LineIndex, PersistentLineIndex
from patchmine.sources.scratch import Scratch

WHITE_SPACE = " \t\n\v\f\r"


class CorpusIncrement(NamedTuple):
    """One increment of a growing corpus, identified by the shared index folder and the increment's name."""

    index_folder: str
    name: str


def dedupe_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 4,
    delivery: CorpusIncrement | None = None,
) -> DataFrame:
    """Deduplicate lines and return each row as a ``document`` struct with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A to Z. If a
    line has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, the document with
    the largest id keeps all its occurrences and the others drop it. Documents are added to a ``LineIndex`` in
    ``batches`` id ranges, in descending order; the number of batches does not affect the result.

    If ``delivery`` is set, the documents are counted together with all earlier increments, whose ids they must not
    reuse, and a line is kept in the first increment that contained it. Rerunning an increment is idempotent.

    A null or empty text counts as one empty line. Rows with the same id count as one document. Rows with a null id
    are not counted and keep all their lines. Returns one row per input row.
    """
    spark = documents.sparkSession
    index = (
        PersistentLineIndex(spark, *delivery, min_length)
        if delivery
        else LineIndex(spark)
    )
    with index, Scratch(spark) as scratch:
        occurrences = scratch.stage(_hash_lines(documents, min_length))
        if not (delivery and index.is_saved):
            for in_batch in _descending_id_ranges(documents, batches):
                index.add(occurrences.filter(in_batch))
            if delivery:
                index.save()
        common_lines = scratch.stage_and_count(
            index.lines().filter(col("documents") >= min_documents)
        )
        duplicates = skew_aware_join(
            occurrences, *common_lines, LINE_HASH_COLUMNS, "documents"
        ).filter(col("doc_id") != col("owner"))
        per_document = duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("line").alias("dropped")
        )
        lines_to_drop, metrics = Scratch(spark).stage_and_measure(
            per_document, lines=F.sum(size("dropped"))
        )

    joined = join_verdicts(
        documents, broadcast_if_small(lines_to_drop, metrics["lines"] or 0), "left"
    )
    annotated = joined.select(
        struct(documents["*"]).alias("document"),
        _split_lines(documents["text"]).alias("lines"),
        coalesce(lines_to_drop["dropped"], array().cast("array<int>")).alias("dropped"),
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return annotated.select(
        "document",
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        concat_ws("\n", transform(kept_indices, lambda i: get("lines", i))).alias(
            "kept_text"
        ),
    )


def drop_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """Replace each text with its deduplicated version from ``dedupe_lines`` and update ``n_chars`` if present.

    A document is dropped if removing lines leaves only whitespace. Documents with no lines removed are unchanged.
    """
    has_dropped_lines = col("n_dropped") > 0
    is_emptied = has_dropped_lines & (btrim("kept_text", lit(WHITE_SPACE)) == "")
    cleaned = col("document").withField("text", col("kept_text"))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withField(
            "n_chars", length("kept_text").cast(documents.schema["n_chars"].dataType)
        )
    # Use a generator: a filter would be pushed below the projection and compute the cleaned text twice.
    output_rows = when(
        ~is_emptied, array(when(has_dropped_lines, cleaned).otherwise(col("document")))
    )
    return dedupe_lines(documents, **options).select(inline(output_rows))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the ``line`` index and the line hash for lines of at least ``min_length``."""
    docs_with_id = documents.select(doc_id(), text_hash(), "text").filter(
        col("doc_id").isNotNull()
    )
    stripped = transform(
        _split_lines(col("text")), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    lines = docs_with_id.select(
        "doc_id", "text_hash", posexplode(stripped).alias("line", "content")
    )
    normalized = lines.filter(length("content") >= min_length).withColumn(
        "key", ascii_lower(col("content"))
    )
    hash_columns = [
        xxhash64(lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS
    ]
    return normalized.select("doc_id", "text_hash", "line", *hash_columns)


def _descending_id_ranges(documents: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split all ids into at most ``num_ranges`` ranges with similar document counts."""
    probabilities = [step / num_ranges for step in range(1, num_ranges)]
    quantiles = (
        documents.select(doc_id()).approxQuantile("doc_id", probabilities, 0.01)
        if probabilities
        else []
    )
    bounds = sorted(
        {min(int(quantile), 2**63 - 1) for quantile in quantiles}, reverse=True
    )
    above_bound = [lit(False), *(col("doc_id") > bound for bound in bounds), lit(True)]
    return [
        current & ~previous for previous, current in zip(above_bound, above_bound[1:])
    ]
