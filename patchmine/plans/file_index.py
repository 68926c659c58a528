"""Index of the source files behind a store's tables, used for change detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from patchmine.functions.identifiers import content_digest, is_cve_file
from patchmine.operators import changes, digest_tree
from patchmine.operators.digest_tree import (
    FOLDER_KEY,
    aggregate_folder_digests,
    compute_digest_terms,
)
from patchmine.plans.background import Background
from patchmine.sources.json_tree import Checkout, load_checkout_files, read_files
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Snapshot


@dataclass(frozen=True)
class FileIndex:
    """Two index tables: ``files`` (``path``, latest ``seq`` and ``digest`` per file) and ``folders`` (folder digests).

    The ``changes_...`` methods return the CVE files to process, with their ``path``, ``seq``, new ``content`` (null for
    a deletion) and ``former``, their existing row in ``files`` if any. This avoids any further lookups by path.
    """

    files: str
    folders: str

    def exists_in(self, snapshot: Snapshot) -> bool:
        return self.files in snapshot and self.folders in snapshot

    def write(self, draft: Draft, files: DataFrame, background: Background) -> None:
        """Initialize the index from a materialized table of all files, which may have extra columns."""
        background.run(draft.replace, self.files, files, bucket_by="path")
        background.run(
            draft.replace,
            self.folders,
            aggregate_folder_digests(
                compute_digest_terms(files.filter(is_cve_file("path")))
            ),
        )

    def merge(self, draft: Draft, files: DataFrame, background: Background) -> None:
        """Upsert a materialized table of changed files and remove their ``former`` digests from the folder digests."""
        background.run(self._merge_folders, draft, files)
        background.run(
            draft.merge, self.files, files.drop("former"), files.select("path")
        )

    def changes_in_feed(self, snapshot: Snapshot, feed: DataFrame) -> DataFrame:
        """Return the files with unapplied changes in a change feed batch."""
        paths = feed.filter(is_cve_file("path")).select("path")
        return changes.get_unapplied_changes(feed, self._known(snapshot, paths))

    def changes_at_paths(
        self, snapshot: Snapshot, root: str, paths: DataFrame
    ) -> DataFrame:
        """Return the given files that changed in the checkout folder ``root``, without opening or listing others."""
        paths = paths.filter(is_cve_file("path")).select("path").distinct()
        files = changes.with_previous_row(
            read_files(root, paths), self._known(snapshot, paths)
        )
        is_changed = ~content_digest("content").eqNullSafe(col("former.digest"))
        return files.filter(is_changed).select(
            "path", "former.seq", "content", "former"
        )

    def changes_in_checkout(
        self, snapshot: Snapshot, checkout: Checkout, scratch: Scratch
    ) -> DataFrame:
        """Return the changed files in a full checkout, hashing it once and comparing only folders whose digests differ.

        For a checkout folder, only the changed files are then re-read. For a table, the changed folders are rescanned.
        """
        tree = load_checkout_files(snapshot.store.spark, checkout).filter(
            is_cve_file("path")
        )
        digests = scratch.stage(changes.compute_file_digests(tree))
        changed_folders, folder_stats = scratch.stage_and_measure(
            aggregate_folder_digests(
                compute_digest_terms(digests), snapshot.read(self.folders)
            ),
            id_ranges=collect_set("id_range"),
            depth=F.max(digest_tree.folder_depth()),
        )
        indexed_files = snapshot.search(
            self.files, KeyFilter("path", id_ranges=folder_stats["id_ranges"])
        ).filter(is_cve_file("path"))
        sides = (
            digest_tree.filter_files_in_folders(side, changed_folders)
            for side in (indexed_files, digests)
        )
        changed_paths = scratch.stage(changes.differing_files(*sides))
        if isinstance(checkout, str):
            changed_files = read_files(checkout, changed_paths)
        else:
            changed_files = changes.with_contents(
                changed_paths,
                tree.filter(
                    digest_tree.build_path_prefix_filter(
                        changed_folders, folder_stats["depth"]
                    )
                ),
            )
        return changed_files.select("path", "former.seq", "content", "former")

    def _merge_folders(self, draft: Draft, files: DataFrame) -> None:
        digest_terms = compute_digest_terms(files).union(
            compute_digest_terms(files.select("path", "former.digest"))
        )
        affected_folders = digest_terms.select(FOLDER_KEY).distinct()
        stored_digests = draft.read(self.folders).join(
            affected_folders, FOLDER_KEY, "left_semi"
        )
        draft.merge(
            self.folders,
            aggregate_folder_digests(stored_digests, digest_terms),
            affected_folders,
        )

    def _known(self, snapshot: Snapshot, paths: DataFrame) -> DataFrame:
        return snapshot.search(self.files, KeyFilter.of_ids(paths)).join(
            paths.distinct(), "path", "left_semi"
        )
