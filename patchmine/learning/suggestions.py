"""Suggest a known fix for unseen vulnerable code using nearest-prototype search.

Comparing every hunk with every known fix would be quadratic. Instead, each hunk gets a few blocking keys
(*signatures*), ranging from its exact removed lines to just its language. One known fix is selected as the
prototype for each signature, and an unseen hunk is matched to the best prototype that shares a signature.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    array_size,
    col,
    concat_ws,
    explode_outer,
    get,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from patchmine.functions.code import normalize_lines, variables
from patchmine.functions.words import jaccard, name_tokens
from patchmine.learning.evaluation import ModelResult, averages, is_held_out
from patchmine.sources.scratch import Scratch

_HUNK_KEY = ("file_id", "hunk_pos")

# A one-line fix adds about this many distinct identifiers. Such fixes generalize best, so they are preferred.
_TYPICAL_ADDED_NAMES = 3


def select_prototypes(train_df: DataFrame) -> DataFrame:
    """Select one representative hunk (the donor) per ``signature``, with the identifiers that its fix adds."""
    added_names = name_tokens("added_lines")
    old_names = name_tokens("code_before")
    donor = struct(
        F.abs(array_size(added_names) - _TYPICAL_ADDED_NAMES).alias("oddness"),
        col("file_id").alias("donor_file_id"),
        col("hunk_pos").alias("donor_hunk_pos"),
        added_names.alias("donor_names"),
        array_size(array_except(added_names, old_names)).alias("new_names"),
        col("first_shape").alias("donor_shape"),
    )
    candidates = _with_signatures(train_df).select(donor.alias("donor"), "signatures")
    by_signature = candidates.select(
        "donor", explode_outer("signatures").alias("signature")
    ).groupBy("signature")
    return by_signature.agg(F.min("donor").alias("donor")).select(
        "signature", "donor.*"
    )


def suggest_fixes(hunks: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Match each unseen hunk to a donor hunk in the same language, with the identifiers that the donor's fix adds.

    Matching uses only the hunk's path, old code and removed lines. Hunks in a language with no known fix are
    dropped. ``prototypes`` should be materialized, so that both join sides get a new shuffle and Spark can split
    skewed partitions.
    """
    query_hunks = _with_signatures(hunks).select(
        *_HUNK_KEY, "removed_names", "old_names", "first_shape", "signatures"
    )
    candidates = query_hunks.withColumn("signature", explode_outer("signatures")).join(
        prototypes, "signature"
    )
    scored_donor = struct(
        _expected_overlap(), "donor_file_id", "donor_hunk_pos", "donor_names"
    )
    best_matches = candidates.groupBy(*_HUNK_KEY).agg(F.max(scored_donor).alias("best"))
    return best_matches.select(
        *_HUNK_KEY, "best.donor_file_id", "best.donor_hunk_pos", "best.donor_names"
    )


def suggest_for_held_out(
    hunks: DataFrame, prototypes: DataFrame | None = None
) -> ModelResult:
    """Suggest fixes for the held-out hunks and compute the ``overlap`` between each donor's fix and the actual fix."""
    replaces_lines = (array_size("removed_lines") > 0) & (array_size("added_lines") > 0)
    eligible_hunks = hunks.filter(col("code_before").isNotNull() & replaces_lines)
    held_out = is_held_out("code_before")
    if prototypes is None:
        prototypes = Scratch(hunks.sparkSession).stage(
            select_prototypes(eligible_hunks.filter(~held_out))
        )
    suggestions = suggest_fixes(
        eligible_hunks.filter(held_out).drop("added_lines", "code_after"), prototypes
    )
    ground_truth = eligible_hunks.filter(held_out).select(
        *_HUNK_KEY, name_tokens("added_lines").alias("true_names")
    )
    predictions = ground_truth.join(suggestions, list(_HUNK_KEY), "left").select(
        *_HUNK_KEY,
        "donor_file_id",
        "donor_hunk_pos",
        jaccard("true_names", "donor_names").alias("overlap")
    )
    return ModelResult(
        predictions, partial(averages, mean_overlap=col("overlap")), prototypes
    )


def _with_signatures(hunks: DataFrame) -> DataFrame:
    removed_code = concat_ws("", "removed_lines")
    features_df = hunks.withColumns(
        {
            "shapes": normalize_lines(removed_code),
            "variables": variables(removed_code),
            "removed_names": name_tokens("removed_lines"),
            "old_names": name_tokens("code_before"),
        }
    ).withColumn("first_shape", xxhash64(get("shapes", 0)))

    first_variable = get("variables", 0)
    second_variable = get("variables", 1)
    min_hash = array_min(transform("removed_names", lambda name: xxhash64(name)))
    blocking_keys = [
        ["shapes", "variables"],
        ["first_shape", first_variable],
        ["first_shape", second_variable],
        ["first_shape"],
        [first_variable],
        [min_hash],
        ["file_path"],
        [],
    ]
    signatures = [
        xxhash64("programming_language", lit(index), *columns)
        for index, columns in enumerate(blocking_keys)
    ]
    return features_df.withColumn("signatures", array(*signatures))


def _expected_overlap() -> Column:
    """Estimate the Jaccard similarity between the identifiers added by the donor and by the unknown fix.

    A fix mostly reuses identifiers from the lines it removes, and sometimes others from the old code. Identifiers
    that a donor introduced, such as a validation function, tend to recur in fixes for the same bug pattern.
    """

    def count_shared(names_column: str) -> Column:
        return array_size(array_intersect("donor_names", names_column))

    same_shape = col("first_shape") == col("donor_shape")
    num_introduced = when(same_shape, col("new_names")).otherwise(0)
    expected_matches = (
        0.4 * count_shared("removed_names")
        + 0.3 * count_shared("old_names")
        + 0.5 * num_introduced
    )
    intersection_size = least(expected_matches, lit(_TYPICAL_ADDED_NAMES))
    return intersection_size / (
        array_size("donor_names") + _TYPICAL_ADDED_NAMES - intersection_size
    )
