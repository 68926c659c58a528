"""Predict the weakness type (CWE) of a CVE from its text, and of a commit from its message and code."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    explode_outer,
    lower,
    when,
    xxhash64,
)

from patchmine.functions.identifiers import cwe_ids
from patchmine.functions.words import name_tokens, prose_tokens
from patchmine.learning.evaluation import (
    TRAIN,
    ModelResult,
    accuracy,
    data_split,
    filter_split,
)
from patchmine.learning.token_models import (
    classify,
    majority_label,
    fit_classifier,
    explode_tokens,
)
from patchmine.schemas import Collection
from patchmine.sources.scratch import Scratch


def predict_cve_weakness(
    cves: DataFrame, model: DataFrame | None = None
) -> ModelResult:
    """Predict a CWE for every CVE with a description, training on those that list exactly one."""
    cwes = cwe_ids("problem_types")
    label = _value_if_unique(array_min(cwes), array_max(cwes))
    examples = Scratch(cves.sparkSession).stage(
        cves.filter(array_size("descriptions") > 0).select(
            "cve_id",
            data_split(label, "cve_id").alias("data_split"),
            label.alias("label"),
            prose_tokens("descriptions", "meta_title").alias("tokens"),
        )
    )
    return _classify_and_evaluate(
        examples.drop("tokens"), explode_tokens(examples), "cve_id", model
    )


def classify_commits(tables: Collection, model: DataFrame | None = None) -> ModelResult:
    """Predict a CWE for every referenced commit, training on those whose CVEs agree on exactly one.

    The train/test split is keyed on the commit hash, so copies of a commit in forks cannot leak across it.
    """
    scratch = Scratch(tables.cve.sparkSession)
    commits = scratch.stage(_labelled_commits(tables))
    # Use explode_outer: for a plain explode, Catalyst infers a filter that recomputes the tokenization.
    words = _commit_words(tables, commits).withColumn("word", explode_outer("words"))
    occurrences = words.select(
        *commits.columns, xxhash64("place", "word").alias("token")
    ).distinct()
    return _classify_and_evaluate(commits, scratch.stage(occurrences), "url", model)


def _value_if_unique(min_value: Column, max_value: Column) -> Column:
    return when(min_value == max_value, min_value)


def _labelled_commits(tables: Collection) -> DataFrame:
    weaknesses = tables.cve.select("cve_id", cwe_ids("problem_types").alias("named"))
    commits = (
        tables.repository.join(weaknesses, "cve_id", "left")
        .groupBy("url")
        .agg(
            _value_if_unique(
                F.min(array_min("named")), F.max(array_max("named"))
            ).alias("label"),
            F.min(lower("commit_hash")).alias("first_hash"),
        )
    )
    commits_with_patches = commits.join(tables.patches.select("url").distinct(), "url")
    return commits_with_patches.select(
        "url", data_split(col("label"), "first_hash").alias("data_split"), "label"
    )


def _commit_words(tables: Collection, commits: DataFrame) -> DataFrame:
    """Tokenize each commit's message, paths and changed lines into ``words``, with the source column in ``place``."""
    files = tables.patches.join(commits, "url")
    hunks = files.join(
        tables.hunks.select("file_id", "removed_lines", "added_lines"), "file_id"
    )

    def tokenize_columns(
        df: DataFrame, tokenize: Callable[[str], Column], *columns: str
    ) -> DataFrame:
        texts = df.unpivot(commits.columns, list(columns), "place", "text")
        return texts.withColumn("words", tokenize("text")).drop("text")

    file_words = tokenize_columns(files, prose_tokens, "message", "file_path")
    return file_words.union(
        tokenize_columns(hunks, name_tokens, "removed_lines", "added_lines")
    )


def _classify_and_evaluate(
    examples: DataFrame, occurrences: DataFrame, key: str, model: DataFrame | None
) -> ModelResult:
    if model is None:
        model = fit_classifier(
            filter_split(examples, TRAIN), filter_split(occurrences, TRAIN)
        )
    score_fn = partial(accuracy, baseline=majority_label(model)[0])
    return ModelResult(classify(examples, occurrences, [key], model), score_fn, model)
