"""Build a store by filtering a collection by language or by merging two collections. Inputs are not modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from patchmine.functions.identifiers import file_id
from patchmine.operators.citations import counted_files
from patchmine.operators.frames import union_by_name
from patchmine.operators.skew import salted_join
from patchmine.plans.background import Background
from patchmine.plans.maintenance import compact
from patchmine.schemas import CORE_TABLES, CVE, HUNKS, PATCHES, REPOSITORY, Collection
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot, Store

FIX_PAIRS = "fix_pairs"


def extract_languages(
    tables: Collection, languages: str | Sequence[str], target: Store
) -> Snapshot:
    """Publish the cited files in the given languages, with their hunks, ``fix_pairs``, links and CVEs.

    Commits stored more than once are deduplicated. Values are copied unchanged.
    """
    draft = target.snapshot().next_draft(fresh=True)
    language_filter = col("programming_language").isin(
        [languages] if isinstance(languages, str) else list(languages)
    )
    draft.replace(
        PATCHES,
        _filter_by_keys(
            counted_files(tables.patches).filter(language_filter),
            tables.repository,
            "url",
        ),
    )
    with Background(target.spark) as background:
        background.run(
            draft.replace,
            HUNKS,
            _filter_by_keys(tables.hunks, draft.read(PATCHES), "file_id"),
        )
        draft.replace(
            REPOSITORY, _filter_by_keys(tables.repository, draft.read(PATCHES), "url")
        )
        draft.replace(
            CVE, _filter_by_keys(tables.cve, draft.read(REPOSITORY), "cve_id")
        )
    draft.replace(
        FIX_PAIRS,
        draft.read(HUNKS).select("file_id", "hunk_pos", "code_before", "code_after"),
    )
    return draft.publish(**draft.shapes(*CORE_TABLES, FIX_PAIRS))


def merge_collections(old: Collection, new: Collection, target: Store) -> Snapshot:
    """Publish the ``new`` collection together with the CVEs and commits that exist only in ``old``.

    A CVE's rows and links all come from one collection, as do a commit's files and hunks; ``new`` takes precedence
    whenever it has any. ``old`` is compacted first. Columns are matched by name and filled with null where
    missing, except that old hunks inherit ``url`` and ``file_pos`` from their file.
    """
    spark = target.spark
    draft = target.snapshot().next_draft(fresh=True)
    with Scratch(spark) as scratch, Background(spark) as background:
        old = compact(old, Store(spark, scratch.new_path())).collection()
        old_cves, old_links = (
            _filter_by_keys(df, new.cve, "cve_id", "left_anti")
            for df in (old.cve, old.repository)
        )
        background.run(draft.replace, CVE, union_by_name([new.cve, old_cves]))
        draft.replace(REPOSITORY, union_by_name([new.repository, old_links]))

        missing_urls = scratch.stage(
            draft.read(REPOSITORY)
            .select("url")
            .subtract(new.patches.select("url").distinct())
        )
        files = scratch.stage(
            _reassign_conflicting_ids(
                _filter_by_keys(old.patches, missing_urls, "url"), new.patches
            )
        )
        background.run(
            draft.replace,
            PATCHES,
            union_by_name([new.patches, files.drop("former_id")]),
        )
        hunks = old.hunks.drop("url", "file_pos").withColumnRenamed(
            "file_id", "former_id"
        )
        hunks = hunks.join(
            files.select("former_id", "file_id", "url", "file_pos"), "former_id"
        ).drop("former_id")
        draft.replace(HUNKS, union_by_name([new.hunks, hunks]))
    return draft.publish(**draft.shapes(*CORE_TABLES))


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    return salted_join(df, keys_df.select(key).distinct(), key, how).select(*df.columns)


def _reassign_conflicting_ids(files: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Reassign ids that collide with ``existing_files``, so hunks join to one file only. ``former_id`` keeps the old id."""
    flagged = files.join(
        existing_files.select("file_id", lit(True).alias("taken")), "file_id", "left"
    )
    resolved_id = when(
        col("taken"), file_id(concat("file_id", "url"), "file_pos")
    ).otherwise(col("file_id"))
    return flagged.withColumns(
        {"former_id": col("file_id"), "file_id": resolved_id}
    ).drop("taken")
