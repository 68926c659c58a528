"""Repair conversation structure by detecting defective rows and editing the rest into alternating turns.

Conversations are processed in blocks of bounded size, and nearly all fit in one block. Longer ones are
range-partitioned, sorted and split. Each block is reduced to its sixteen state transition costs, the divide-and-conquer
solver in ``turn_edits`` uses those to fix the states at the block boundaries, and each block is then solved
independently. The result does not depend on where the boundaries fall. Texts stay in the JVM while solving; the solver
only receives a one-character code per row.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    get,
    isnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rtrim,
    sha2,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_add,
    try_subtract,
    unhex,
    upper,
    when,
)

from patchmine.llm.joins import skew_aware_join
from patchmine.llm.turn_edits import (
    END,
    START,
    UNUSABLE,
    EditCostModel,
    find_optimal_states,
)
from patchmine.operators.frames import with_pushdown_barrier
from patchmine.sources.scratch import Scratch

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Added to each row's text size, which also bounds the number of rows per block.
_ROW_OVERHEAD_BYTES = 500

# ``conversation`` wraps the id in a struct so that joins on it are null-safe.
_BLOCK_KEY = ["conversation", "block"]
_SORT_COLUMNS = ["turn", "role", "text"]


def repair_conversations(
    turns: DataFrame,
    cost_model: EditCostModel = EditCostModel(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the minimum-cost repair of each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row is a ``block`` of at most roughly ``block_bytes``; ``whole`` is true if the conversation did not
    need splitting. The row has the ``COUNT_COLUMNS`` (additive across blocks), the ``audit`` trail of its edits, and
    its repaired ``turns``, numbered from ``first_turn``. Use ``repaired_turns`` or ``summarise_repairs`` to combine
    blocks.

    Only a row's first matching defect is counted: ``blank`` if it contains only ASCII whitespace, ``duplicate`` if an
    earlier row has the same role and text, and ``truncated`` if it does not end in one of ``.!?``. Blank and duplicate
    rows are always deleted. Roles are identified by their first letter. ``illegal`` counts invalid role transitions
    between adjacent rows, and ``gaps`` counts missing turn numbers.

    Rows are ordered by turn (nulls first), then by role and text. Null roles and texts are treated as empty, and all
    rows with a null id form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    scratch = Scratch(turns.sparkSession)
    string_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), *string_cols
    )
    sizes = rows.groupBy("conversation").agg(
        count("*").alias("rows"), F.sum(_estimated_row_bytes()).alias("bytes")
    )
    oversized, oversized_count = scratch.stage_and_count(
        sizes.filter(col("bytes") > block_bytes).drop("bytes")
    )
    if not oversized_count:
        return _repair_single_block(rows, cost_model)
    flagged = skew_aware_join(
        rows, oversized, oversized_count, "conversation", "rows", "left"
    )
    short_df, long_df = (
        flagged.filter(isnull("rows") == is_short).drop("rows")
        for is_short in (True, False)
    )
    return _repair_single_block(short_df, cost_model).union(
        _repair_in_blocks(
            scratch, _assign_blocks(scratch, long_df, block_bytes), cost_model
        )
    )


def repaired_turns(blocks: DataFrame) -> DataFrame:
    """Explode blocks into ``conv_id``, zero-based ``turn``, ``role``, ``text`` and, for retained rows, ``source_turn``."""
    exploded = blocks.select(
        "conv_id", "first_turn", posexplode("turns").alias("place", "repaired")
    )
    return exploded.select(
        "conv_id", (col("first_turn") + col("place")).alias("turn"), "repaired.*"
    )


def summarise_repairs(blocks: DataFrame) -> DataFrame:
    """Return the ``COUNT_COLUMNS``, ``audit`` and SHA-256 of the repaired ``role:text`` lines for each ``conv_id``.

    Partial digests cannot be merged, so the blocks of a long conversation are streamed through one hash in order.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    block_summaries = blocks.select(
        "conv_id",
        "block",
        "whole",
        *COUNT_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("lines"),
    )
    single_block_df = block_summaries.filter("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    multi_block_df = (
        block_summaries.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )
    return (
        single_block_df
        if multi_block_df.isEmpty()
        else single_block_df.union(
            multi_block_df.mapInArrow(_merge_block_summaries, single_block_df.schema)
        )
    )


def _estimated_row_bytes() -> Column:
    return octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _repair_single_block(rows: DataFrame, cost_model: EditCostModel) -> DataFrame:
    blocks = _aggregate_blocks(rows.withColumn("seen", lit(False)), ["conversation"])
    zero = lit(0).cast("long")
    boundary_cols = {
        "kinds": concat("kinds", lit(END)),
        "entered": lit(START),
        "left": lit(START),
    }
    solved = blocks.withColumns(boundary_cols).withColumn(
        "repair", _solve_edits(cost_model)
    )
    return _apply_edits(
        solved.withColumns({"block": zero, "whole": lit(True), "first_turn": zero})
    )


def _assign_blocks(scratch: Scratch, rows: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``block`` id that ascends in row order, and a ``seen`` flag for duplicates of a row in an earlier block."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative_bytes = np.zeros(1, np.int64)
        for batch in batches:
            cumulative_bytes = cumulative_bytes[-1] + np.cumsum(
                batch["weight"].to_numpy()
            )
            block_ids = batch["block"].to_numpy() + cumulative_bytes // block_bytes
            yield batch.drop_columns("block").append_column(
                batch.field("block"), pa.array(block_ids)
            )

    # The row id is a tiebreaker that lets range partitioning spread any number of identical rows across partitions.
    rows_with_id = scratch.stage(rows.withColumn("row", monotonically_increasing_id()))
    sorted_rows = rows_with_id.repartitionByRange(
        "conversation", *_SORT_COLUMNS, "row"
    ).sortWithinPartitions("conversation", *_SORT_COLUMNS)
    base_block_id = shiftleft(spark_partition_id().cast("long"), 40).alias("block")
    sized_rows = sorted_rows.select(
        *rows.columns, _estimated_row_bytes().alias("weight"), base_block_id
    )
    rows_with_block = scratch.stage(
        sized_rows.mapInArrow(assign_block_ids, sized_rows.schema).drop("weight")
    )

    dedup_key = ["conversation", "digest"]
    hashed = rows_with_block.withColumn(
        "digest", unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    )
    block_range_aggs = F.min("block").alias("first"), F.max("block").alias("last")
    block_ranges = hashed.groupBy(dedup_key).agg(
        *block_range_aggs, count("*").alias("rows")
    )
    cross_block_duplicates = scratch.stage_and_count(
        block_ranges.filter(col("first") < col("last"))
    )
    seen = coalesce(col("block") > col("first"), lit(False)).alias("seen")
    return skew_aware_join(
        hashed, *cross_block_duplicates, dedup_key, "rows", "left"
    ).select(*rows_with_block.columns, seen)


def _aggregate_blocks(rows: DataFrame, block_key: list[str]) -> DataFrame:
    """Aggregate each block into its sorted ``rows``, their encoded ``kinds``, and the block-local counts."""
    is_duplicate = (
        row_number().over(
            Window.partitionBy(*block_key, "role", "text").orderBy("turn")
        )
        > 1
    )
    trimmed = rtrim("text", lit(" \t\n\v\f\r"))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    defect = (
        when(trimmed == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~is_complete, "truncated")
    )
    classified = (
        rows.repartition(*block_key)
        .withColumn("seen", col("seen") | is_duplicate)
        .withColumn("fault", defect)
    )
    blocks = classified.groupBy(block_key).agg(
        sort_array(collect_list(struct(*_SORT_COLUMNS, "seen", "fault"))).alias("rows"),
        *(count_if(col("fault") == name).alias(name) for name in DEFECT_TYPES),
    )

    def encode_kind(row: Column) -> Column:
        role_code = when(
            _role_initial(row).isin("s", "u", "a"), _role_initial(row)
        ).otherwise("o")
        defect = row["fault"]
        return (
            when(defect.isNull(), role_code)
            .when(defect == "truncated", upper(role_code))
            .otherwise(UNUSABLE)
        )

    def sum_over_adjacent_rows(metric) -> Column:
        pair_values = transform(
            "rows", lambda row, index: metric(get("rows", index - 1), row)
        )
        return aggregate(pair_values, lit(0).cast("long"), try_add)

    kinds = array_join(transform("rows", encode_kind), "")
    return blocks.withColumns(
        {
            "kinds": kinds,
            "gaps": sum_over_adjacent_rows(_count_missing_turns),
            "illegal": sum_over_adjacent_rows(_illegal_transition_flag),
        }
    )


def _role_initial(row: Column) -> Column:
    return substring(row["role"], 1, 1)


def _count_missing_turns(earlier: Column, later: Column) -> Column:
    return when(
        earlier["turn"] < later["turn"],
        try_subtract(later["turn"] - 1, earlier["turn"]),
    ).otherwise(0)


def _illegal_transition_flag(earlier: Column, later: Column) -> Column:
    return when(
        ~concat(_role_initial(earlier), _role_initial(later)).isin("su", "ua", "au"), 1
    ).otherwise(0)


def _repair_in_blocks(
    scratch: Scratch, rows: DataFrame, cost_model: EditCostModel
) -> DataFrame:
    @arrow_udf("array<array<array<long>>>")
    def compute_transition_costs(kinds: pa.Array) -> pa.Array:
        return pa.array(
            [
                [
                    list(exit_costs.items())
                    for exit_costs in cost_model.passage(block_kinds)
                ]
                for block_kinds in kinds.to_pylist()
            ]
        )

    def get_boundary_row(index: int) -> Column:
        return element_at("rows", index).dropFields("text")

    blocks = scratch.stage(_aggregate_blocks(rows, _BLOCK_KEY))
    block_window = Window.partitionBy("conversation").orderBy("block")
    transition_costs = blocks.select(
        *_BLOCK_KEY, compute_transition_costs("kinds").alias("passage")
    )
    schema = (
        blocks.select(_BLOCK_KEY)
        .schema.add("entered", "long")
        .add("left", "long")
        .add("ending", "string")
    )
    states = transition_costs.groupBy("conversation").applyInArrow(
        lambda table: _solve_boundary_states(table, cost_model), schema
    )

    block_metadata = blocks.select(
        *_BLOCK_KEY,
        "kinds",
        get_boundary_row(1).alias("head"),
        get_boundary_row(-1).alias("tail"),
    )
    solver_input = block_metadata.join(states, _BLOCK_KEY).withColumn(
        "kinds", concat("kinds", "ending")
    )
    solved = scratch.stage(solver_input.withColumn("repair", _solve_edits(cost_model)))
    boundary_stats = solved.select(
        *_BLOCK_KEY,
        _count_missing_turns(lag("tail").over(block_window), col("head")).alias(
            "gap_at_cut"
        ),
        _illegal_transition_flag(lag("tail").over(block_window), col("head")).alias(
            "illegal_at_cut"
        ),
        (F.sum(size("repair.turns")).over(block_window) - size("repair.turns")).alias(
            "first_turn"
        ),
    )
    joined = blocks.join(solved.select(*_BLOCK_KEY, "repair"), _BLOCK_KEY).join(
        boundary_stats, _BLOCK_KEY
    )
    counts = {
        "gaps": try_add("gaps", "gap_at_cut"),
        "illegal": col("illegal") + col("illegal_at_cut"),
    }
    return _apply_edits(joined.withColumns({**counts, "whole": lit(False)}))


def _solve_boundary_states(blocks: pa.Table, cost_model: EditCostModel) -> pa.Table:
    """Return the entry and exit states of each block in one conversation, with the end marker on the last block."""
    blocks = blocks.sort_by("block")
    transitions = [
        [dict(exit_costs) for exit_costs in block_costs]
        for block_costs in blocks["passage"].to_pylist()
    ]
    boundary_states = find_optimal_states(
        [*transitions, cost_model.passage(END)], START, START
    )[:-2]
    state_columns = {
        "entered": [START, *boundary_states],
        "left": [*boundary_states, START],
        "ending": [""] * len(boundary_states) + [END],
    }
    return pa.table({**{name: blocks[name] for name in _BLOCK_KEY}, **state_columns})


def _solve_edits(cost_model: EditCostModel) -> Column:
    turns_type = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))

    @arrow_udf(
        "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
    )
    def repair(
        kinds: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Memoize the solver, since short conversations share only a few distinct patterns.
        repairs = map(
            cache(cost_model.repair),
            kinds.to_pylist(),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(
            repairs,
            pa.struct({"cost": pa.int64(), "audit": pa.string(), "turns": turns_type}),
        )

    return repair("kinds", "entered", "left")


def _apply_edits(solved: DataFrame) -> DataFrame:
    def build_repaired_turn(turn: Column) -> Column:
        source_row = get("rows", turn["row"])
        role = coalesce(turn["role"], source_row["role"])
        text = coalesce(source_row["text"], lit(""))
        return struct(
            role.alias("role"),
            text.alias("text"),
            source_row["turn"].alias("source_turn"),
        )

    flattened = with_pushdown_barrier(
        solved,
        cost=col("repair.cost"),
        audit=col("repair.audit"),
        turns=col("repair.turns"),
    )
    turns = transform("turns", build_repaired_turn).alias("turns")
    return flattened.select(
        "conversation.conv_id",
        "block",
        "whole",
        *COUNT_COLUMNS,
        "audit",
        "first_turn",
        turns,
    )


def _merge_block_summaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_batches = (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    )
    blocks = (
        (row_batch["conv_id"][0], *row_batch.to_pylist()) for row_batch in row_batches
    )
    for conv_id, conversation_blocks in groupby(blocks, itemgetter(0)):
        totals = Counter()
        audit = []
        digest = hashlib.sha256()
        separator = ""
        for _, block in conversation_blocks:
            totals.update({name: block[name] or 0 for name in COUNT_COLUMNS})
            audit.append(block["audit"])
            if block["lines"]:
                digest.update((separator + block["lines"]).encode())
                separator = "\n"
        summary = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary])
