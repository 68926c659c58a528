"""Input schemas and stored table names."""

from typing import NamedTuple

from pyspark.sql import DataFrame

CVE = "cve"
REPOSITORY = "repository"
PATCHES = "patch_collection"
HUNKS = "hunk_collection"
CORE_TABLES = (CVE, REPOSITORY, PATCHES, HUNKS)

REJECTS = "rejects"
TREE_FILES = "tree_files"
TREE_FOLDERS = "tree_folders"
COMMIT_LINKS = "commit_links"
COMMIT_TEXT = "commit_text"
PRODUCT_INDEX = "product_index"

# Lookup key columns for each stored table.
LOOKUP_COLUMNS = {
    TREE_FILES: ("path",),
    CVE: ("path", "cve_id"),
    REPOSITORY: ("cve_id", "url"),
    PATCHES: ("url",),
    COMMIT_LINKS: ("url",),
    COMMIT_TEXT: ("url",),
    REJECTS: ("item",),
    PRODUCT_INDEX: ("product",),
}


class Collection(NamedTuple):
    """The four core tables, in ``CORE_TABLES`` order."""

    cve: DataFrame
    repository: DataFrame
    patches: DataFrame
    hunks: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(CORE_TABLES, self))


# ``impacts`` and ``metrics`` have no fixed schema, so they are read as JSON strings and parsed separately.
RECORD_SCHEMA = """struct<
    cveMetadata: struct<
        cveId: string, state: string, assignerShortName: string, datePublished: string, dateUpdated: string>,
    containers: struct<cna: struct<
        title: string,
        descriptions: array<struct<value: string>>,
        references: array<struct<url: string>>,
        problemTypes: array<struct<descriptions: array<struct<cweId: string>>>>,
        impacts: string,
        metrics: string>>>"""

TREE_SCHEMA = "path string, content string"

CHANGE_FEED_SCHEMA = """
    seq bigint, path string, change_type string, content string, changed_at timestamp, pulled_at timestamp"""

COMMIT_TEXT_SCHEMA = "url string, diff string, patch string, error string"

RECORDED_RESPONSE_SCHEMA = """
    response_id bigint, request_url string, status int, charset string, body binary, fetched_at timestamp"""

INPUT_SCHEMAS = {
    "raw_cve": TREE_SCHEMA,
    "raw_cve_prev": TREE_SCHEMA,
    "cve_changes": CHANGE_FEED_SCHEMA,
    "commit_text": COMMIT_TEXT_SCHEMA,
    "http_responses": RECORDED_RESPONSE_SCHEMA,
    "retry_responses": RECORDED_RESPONSE_SCHEMA,
    "stored_cve": """
        cve_id string, state string, assigner_short_name string, date_published timestamp,
        date_updated timestamp, meta_title string, descriptions array<string>, reference_urls array<string>,
        problem_types array<string>, impacts array<string>, metrics string""",
    "stored_repository": """
        cve_id string, reference_url string, vcs string, repo string, commit_hash string, ref_pos int,
        url string""",
    "stored_patches": """
        file_id string, url string, file_pos int, file_path string, patch_info string, source_file string,
        source_timestamp string, target_file string, target_timestamp string, is_binary_file boolean,
        programming_language string, message string""",
    "stored_hunks": """
        file_id string, hunk_pos int, file_path string, hunk string, added_lines array<string>,
        removed_lines array<string>, code_before string, code_after string, source_start int,
        source_length int, target_start int, target_length int, section_header string, hunk_length int,
        programming_language string""",
    "flat_cve": """
        cve_id string, state string, date_published string, meta_title string, reference_urls string,
        problem_types string, impacts string, base_score string, serial_no string""",
}
