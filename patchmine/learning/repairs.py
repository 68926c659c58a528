"""Repair code with rewrite rules learned from before/after pairs.

A rule maps a normalized line (its shape) to its most frequent rewrite, with variables as placeholders: a deletion,
a replacement, or the same line with a guard added. Its confidence is the fraction of all training lines of that
shape, changed or not, that were rewritten this way. Every hunk is known to need a fix, so a repair always applies
the highest-confidence matching rule, plus any others above ``CONFIDENCE_THRESHOLD``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    greatest,
    inline_outer,
    isnotnull,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from patchmine.functions.code import (
    apply_template,
    code_lines,
    line_edits,
    normalize_lines,
    build_rewrite_template,
)
from patchmine.learning.evaluation import ModelResult, averages, is_held_out
from patchmine.sources.scratch import Scratch

MIN_SUPPORT = 2
CONFIDENCE_THRESHOLD = 0.5

_HUNK_KEY = ("file_id", "hunk_pos")

# Smoothing pseudo-count of unchanged lines, so a rule seen twice does not outrank one seen a hundred times.
_PRIOR_LINES = 2


def learn_rules(train_df: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Learn the most frequent ``template`` per line ``shape`` (null deletes it), with ``support`` and ``confidence``."""
    edits = train_df.select(
        line_edits("code_before", "code_after").alias("edits")
    ).select(inline_outer("edits"))
    rewrites = edits.filter(col("old").isNotNull()).select(
        get(normalize_lines("old"), 0).alias("shape"),
        build_rewrite_template(col("old"), col("new")).alias("template"),
    )
    top_rules = (
        rewrites.groupBy("shape", "template")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
        .groupBy("shape")
        .agg(F.max(struct("support", "template")).alias("rule"))
    )
    shape_counts = (
        train_df.select(explode_outer(normalize_lines("code_before")).alias("shape"))
        .groupBy("shape")
        .count()
    )
    support = col("rule.support")
    confidence = support / (greatest("count", support) + _PRIOR_LINES)
    return top_rules.join(shape_counts, "shape").select(
        "shape", "rule.template", support, confidence.alias("confidence")
    )


def repair(hunks: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``repaired_code``, derived only from ``code_before``, and the positions of the ``edited_lines``.

    ``confidence`` is the highest among the applied edits. If no rule matches, it is null and the code is unchanged.
    ``rules`` should be materialized, so that both join sides get a new shuffle and Spark can split skewed partitions.
    """
    lines = arrays_zip(
        code_lines("code_before").alias("line"),
        normalize_lines("code_before").alias("shape"),
    )
    shapes = hunks.select(
        *_HUNK_KEY, posexplode_outer(lines).alias("line_pos", "own")
    ).select("*", "own.*")
    candidate = struct(-col("confidence"), "line_pos", "confidence", "template")
    candidates = (
        shapes.dropna(subset="line")
        .join(rules, "shape")
        .groupBy(*_HUNK_KEY)
        .agg(collect_list(candidate).alias("edits"))
    )
    selected_edits = F.filter(
        sort_array("edits"),
        lambda edit, rank: (rank == 0) | (edit["confidence"] > CONFIDENCE_THRESHOLD),
    )

    def rewrite_line(line: Column, position: Column) -> Column:
        edit = get("edits", array_position("edited_lines", position).cast("int") - 1)
        return when(edit.isNull(), line).otherwise(
            apply_template(line, edit["template"])
        )

    return (
        hunks.join(
            candidates.withColumn("edits", selected_edits), list(_HUNK_KEY), "left"
        )
        .withColumn("edited_lines", coalesce("edits.line_pos", array()))
        .withColumn("confidence", get("edits.confidence", 0))
        .withColumn(
            "repaired_code",
            array_join(transform(code_lines("code_before"), rewrite_line), ""),
        )
        .drop("edits")
    )


def repair_held_out(hunks: DataFrame, rules: DataFrame | None = None) -> ModelResult:
    """Repair every held-out hunk that has code, and evaluate it against the actual fix where available.

    ``fault_found`` is true if the repair and the fix edit a common line. ``exact_match`` is true if the repaired
    code equals the fixed code.
    """
    hunks_with_code = hunks.filter(isnotnull("code_before"))
    held_out = is_held_out("code_before")
    if rules is None:
        rules = Scratch(hunks.sparkSession).stage(
            learn_rules(hunks_with_code.filter(~held_out & isnotnull("code_after")))
        )
    actual_edited_lines = when(
        isnotnull("code_after"), line_edits("code_before", "code_after")["line_pos"]
    )
    measures = {
        "fault_found": arrays_overlap("edited_lines", actual_edited_lines),
        "exact_match": col("repaired_code") == col("code_after"),
    }
    repaired = repair(hunks_with_code.filter(held_out), rules).withColumns(measures)
    output_columns = [
        "programming_language",
        "code_before",
        "repaired_code",
        "edited_lines",
        "confidence",
        *measures,
    ]
    score_fn = partial(averages, **{name: col(name) for name in measures})
    return ModelResult(repaired.select(*_HUNK_KEY, *output_columns), score_fn, rules)
