"""Builders for small test inputs. All records, projects, hashes and code are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from patchmine.schemas import (
    CHANGE_FEED_SCHEMA,
    COMMIT_TEXT_SCHEMA,
    INPUT_SCHEMAS,
    TREE_SCHEMA,
    Collection,
)
from patchmine.sources.tables import STORED_INPUTS
from tests.helpers import create_df

START_TIME = datetime(2024, 12, 1, tzinfo=UTC)


def cve_id(number: int) -> str:
    return f"CVE-2020-{number:07d}"


def path(number: int) -> str:
    return f"cves/2020/{cve_id(number)}.json"


def commit_url(digit: str, project: str = "acme/parser") -> str:
    return f"https://github.com.example/{project}/commit/{digit * 40}"


def record(number: int, *urls: str, metadata: dict | None = None, **cna) -> str:
    references = [{"url": url} for url in urls]
    return json.dumps(
        {
            "cveMetadata": {"cveId": cve_id(number), **(metadata or {})},
            "containers": {"cna": {"references": references, **cna}},
        }
    )


def make_single_file_diff(name: str, hunks: int = 1) -> str:
    hunk_text = "".join(
        f"@@ -{line},1 +{line},1 @@\n-old {name}\n+new {name}\n"
        for line in range(1, hunks + 1)
    )
    return f"diff --git a/{name} b/{name}\n--- a/{name}\n+++ b/{name}\n{hunk_text}"


def tree(spark, files: dict[str, str]):
    return create_df(spark, TREE_SCHEMA, files.items())


def create_commit_text_df(spark, diffs: dict[str, str | None]):
    rows = [(url, diff, "Subject: [PATCH] Fix\n", None) for url, diff in diffs.items()]
    return create_df(spark, COMMIT_TEXT_SCHEMA, rows)


def change(
    seq: int, file_path: str, content: str | None, hours_late: float = 0
) -> tuple:
    changed_at = START_TIME + timedelta(hours=seq)
    change_type = "deleted" if content is None else "modified"
    return (
        seq,
        file_path,
        change_type,
        content,
        changed_at,
        changed_at + timedelta(hours=hours_late),
    )


def feed(spark, *changes: tuple):
    return create_df(spark, CHANGE_FEED_SCHEMA, changes)


def stored(spark, name: str, rows):
    return create_df(spark, INPUT_SCHEMAS[f"stored_{name}"], rows)


def collection(spark, cve=(), repository=(), patches=(), hunks=()) -> Collection:
    tables = zip(STORED_INPUTS, (cve, repository, patches, hunks))
    return Collection(
        *[create_df(spark, INPUT_SCHEMAS[name], rows) for name, rows in tables]
    )
