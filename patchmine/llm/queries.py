"""Predefined queries that apply each corpus operator to a full table in a directory of Parquet files."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    to_json,
    transform,
)

from patchmine.llm import (
    context_tree,
    decontamination,
    licenses,
    lines,
    packing,
    quality,
    toxicity,
    urls,
    warc,
)
from patchmine.llm.conversations import (
    repair_conversations,
    repaired_turns,
    summarise_repairs,
)
from patchmine.llm.near_duplicates import find_near_duplicates
from patchmine.llm.periodic_runs import find_runs
from patchmine.llm.similar_vectors import find_similar_vectors
from patchmine.llm.tokens import tokenize_into_pieces
from patchmine.llm.unigrams import train_unigrams
from patchmine.llm.url_examples import load_seed_examples
from patchmine.sources.scratch import Scratch, create_work_folder
from patchmine.sources.tables import repartition_if_needed

# Licence names whose exact matches are counted separately from all other matches.
BASE_PHRASES = ("apache license", "cc by", "gnu general public license", "mit license")

URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning it if its layout would leave cores idle."""
    return repartition_if_needed(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences mentioned in each document. ``score`` is the normalized edit similarity of the best match."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    exact_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    similarities = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return scanned.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_distinct_sorted("base.label").alias("base_labels"),
        _join_distinct_sorted("matches.label").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json("matches").alias("matches"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, examples: str | None = None
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a model trained on custom or built-in labelled URLs."""
    model = urls.train_url_model(
        spark.read.parquet(examples) if examples else load_seed_examples(spark)
    )
    return urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES, model)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the metadata of the records read back. A corrupt record fails the query."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        f"{create_work_folder(spark, 'warc')}/archives",
    )
    return warc.read_archives(archives).select(
        warc.fail_if_corrupt("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under unigram and context tree models, holding out one of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    unigrams, train_tokens = train_unigrams(documents, ~held_out)
    ngrams = context_tree.count_ngrams(documents, ~held_out)
    ngram_costs = context_tree.ContextTree.train(ngrams).price(ngrams)
    return context_tree.compute_code_lengths(documents, ngram_costs, unigrams).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def trained_context_tree(
    spark: SparkSession, data_dir: str, depth: int = context_tree.DEFAULT_DEPTH
) -> DataFrame:
    """Train a language model on all documents and return it as a table for scoring other documents later."""
    ngrams = context_tree.count_ngrams(
        read_table(spark, data_dir, "documents"), depth=depth
    )
    return context_tree.ContextTree.train(ngrams).rows


def saved_model_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Compute each document's bits per byte under a saved language model trained on other documents."""
    tree = context_tree.ContextTree.from_rows(spark.read.parquet(model))
    return context_tree.score_texts(read_table(spark, data_dir, "documents"), tree)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to every document piece."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token ids of each training sequence, with its documents and their start offsets."""
    pieces = Scratch(spark).stage(
        token_pieces(read_table(spark, data_dir, "documents"))
    )
    return packing.assemble_sequences(
        pieces, packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, with a checksum of each piece's ids. The directory defaults to ``$TOKENIZER_DIR``."""
    pieces = token_pieces(documents, tokenizer_dir)
    piece_metadata = pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "text_hash",
    )
    placements = packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)
    return placements.select(*placements.drop("text_hash").columns, "text_hash")


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into the pieces that ``packing_plan`` packs."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(documents, tokenizer_path, END_ID, SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    deduped = lines.dedupe_lines(
        read_table(spark, data_dir, "documents"), min_length=40, min_documents=5
    )
    return deduped.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    weights = toxicity.learn_weights(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.ToxicityModel.from_table(weights)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and hash the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        documents, benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality checks and which rules it fails."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        _join_distinct_sorted("failed_rules").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share at least 80% of their word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=2, similarity_percent=80).drop(
        "text_hash"
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a group, linking those with the same label and a cosine similarity of at least 0.93."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's faults and the minimum-cost edits that make its turns alternate."""
    return summarise_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after applying the minimum-cost edits that make them alternate."""
    return repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs of words and its text with the repeats removed."""
    return find_runs(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _join_distinct_sorted(names: str) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
