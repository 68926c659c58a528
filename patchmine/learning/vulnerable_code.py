"""Classify code as vulnerable or fixed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, concat, lit, log2, sequence, when

from patchmine.functions.code import normalize_lines
from patchmine.functions.diff_text import line_count
from patchmine.functions.words import name_tokens, prefix_tokens
from patchmine.learning.evaluation import (
    TEST,
    TRAIN,
    ModelResult,
    area_under_roc,
    is_held_out,
    filter_split,
)
from patchmine.learning.token_models import classify, fit_classifier, explode_tokens
from patchmine.sources.scratch import Scratch


def predict_vulnerable_code(
    hunks: DataFrame, model: DataFrame | None = None, language: str = "C"
) -> ModelResult:
    """Score both sides of every hunk that changes code. ``score`` is the probability of being the pre-fix side.

    The train/test split is keyed on the old code, so duplicate hunks cannot leak across it.
    """
    before = col("code_before")
    after = col("code_after")
    changes_code = (before != "") & (after != "") & (before != after)
    pairs = hunks.filter(
        (col("programming_language") == language) & changes_code
    ).select(
        "file_id",
        "hunk_pos",
        when(is_held_out(before), TEST).otherwise(TRAIN).alias("data_split"),
        before.alias("before"),
        after.alias("after"),
    )
    sides = pairs.unpivot(
        ["file_id", "hunk_pos", "data_split"], ["before", "after"], "label", "code"
    )
    features_df = sides.withColumns(
        {"side": col("label"), "tokens": _extract_features(col("code"))}
    )
    examples = Scratch(hunks.sparkSession).stage(features_df.drop("code"))

    occurrences = explode_tokens(examples)
    examples = examples.drop("tokens")
    if model is None:
        model = fit_classifier(
            filter_split(examples, TRAIN), filter_split(occurrences, TRAIN)
        )
    score = when(col("predicted") == "before", col("confidence")).otherwise(
        1 - col("confidence")
    )
    predictions = classify(
        examples, occurrences, ["file_id", "hunk_pos", "side"], model
    ).select(
        "file_id",
        "hunk_pos",
        "side",
        "data_split",
        (col("label") == "before").cast("int").alias("label"),
        score.alias("score"),
    )
    return ModelResult(predictions, area_under_roc, model)


def _extract_features(code: Column) -> Column:
    """Return tokens for identifiers, normalized lines and each log-scale size bucket up to the code's line count."""
    size_buckets = sequence(lit(0), (4 * log2(line_count(code))).cast("int")).cast(
        "array<string>"
    )
    shapes = array_distinct(normalize_lines(code))
    return concat(
        name_tokens(code),
        prefix_tokens("shape", shapes),
        prefix_tokens("size", size_buckets),
    )
