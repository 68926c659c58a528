"""Exports for downstream consumers outside the store."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from patchmine.operators.citations import get_cited_files, dedupe_cves_by_id, with_hunks
from patchmine.operators.skew import hot_keys, salted_join
from patchmine.operators.text_tables import (
    from_text_table,
    table_checksum,
    to_text_table,
)
from patchmine.operators.whole_diffs import reconstruct_diffs
from patchmine.schemas import Collection
from patchmine.sources.delimited import read_delimited, write_csv
from patchmine.sources.store import Snapshot, Store

COMMIT_DIFFS = "commit_diffs"
FIX_PAIRS = "cve_fix_pairs"
FIX_PAIR_COLUMNS = (
    "cve_id",
    "file_id",
    "hunk_pos",
    "url",
    "file_path",
    "programming_language",
    "message",
    "problem_types",
    "code_before",
    "code_after",
)


def export_fix_pairs(tables: Collection, target: Store) -> Snapshot:
    """Publish every before/after code pair with its CVE, partitioned by ``language``.

    The data files also store the language as a column, so each partition can be read on its own. Each export
    overwrites the previous one.
    """
    weaknesses = dedupe_cves_by_id(tables.cve, "problem_types")
    hot_cve_ids = hot_keys(tables.repository, "cve_id")
    files = salted_join(
        get_cited_files(tables), weaknesses, "cve_id", "left", hot_cve_ids
    )
    pairs = with_hunks(
        files,
        tables.hunks,
        "file_path",
        "programming_language",
        "code_before",
        "code_after",
    )
    draft = target.draft()
    export_df = pairs.select(
        *FIX_PAIR_COLUMNS, col("programming_language").alias("language")
    )
    return draft.publish(
        rows=draft.replace(FIX_PAIRS, export_df, partition_by=["language"])
    )


def export_commit_diffs(tables: Collection, target: Store) -> Snapshot:
    """Overwrite the export with the reconstructed diffs of all stored commits, and report how many are damaged."""
    draft = target.draft()
    commit_count = draft.replace(COMMIT_DIFFS, reconstruct_diffs(tables))
    return draft.publish(
        commits=commit_count,
        damaged=draft.read(COMMIT_DIFFS).filter("has_gaps OR status != 'ok'").count(),
    )


def export_as_text(table: DataFrame, output_dir: str) -> DataFrame:
    """Write a table as CSV to a new directory, and return it read back as string columns.

    Raises ``ValueError`` if the export does not round-trip to exactly the rows that were written.
    """
    observation = Observation()
    write_csv(
        to_text_table(
            table.observe(observation, table_checksum(table).alias("checksum"))
        ),
        output_dir,
    )
    text_df = read_delimited(table.sparkSession, output_dir, table.columns)
    restored_df = from_text_table(text_df, table.schema)
    if (
        restored_df.agg(table_checksum(restored_df)).first()[0]
        != observation.get["checksum"]
    ):
        raise ValueError(
            f"the text export in {output_dir} does not restore to the table that it was made from"
        )
    return text_df
