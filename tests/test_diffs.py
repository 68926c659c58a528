"""Tests for diff parsing. All diffs, including the malformed ones, are synthetic."""

import difflib
import random

from patchmine.analytics.fixes import commit_change_sizes
from patchmine.functions.diff_text import commit_subject
from patchmine.functions.languages import language
from patchmine.operators import diffs
from tests import samples
from tests.helpers import evaluate, rows

DIFF = """\
text before the first file
diff --git a/src/buf.c b/src/buf.c
index 1111111..2222222 100644
--- a/src/buf.c
+++ b/src/buf.c
@@ -10,3 +10,4 @@ int copy(char *s)
 char b[8];
-strcpy(b, s);
+strncpy(b, s, 7);
+b[7] = 0;
 return 0;
@@ -40 +41 @@
-int n; diff --git a/x b/x
+@@ -1 +1 @@
diff --git a/old.sql b/old.sql
deleted file mode 100644
--- a/old.sql\t2020-01-01 10:00:00
+++ /dev/null
@@ -1,2 +0,0 @@
--- open to all
-new file mode
\\ No newline at end of file
diff --git a/a.py b/b.py
similarity index 100%
rename from a.py
rename to b.py
diff --git a/logo.png b/logo.png
new file mode 100644
Binary files /dev/null and b/logo.png differ
"""


def parse_changed_files(spark, *texts):
    commits_df = samples.create_commit_text_df(
        spark, {f"u{index:04d}": text for index, text in enumerate(texts)}
    )
    return diffs.changed_files(diffs.validate_commits(commits_df))


def test_patch_rows_returns_one_row_per_file(spark):
    patches_df = diffs.patch_rows(parse_changed_files(spark, DIFF))
    columns = [
        "file_pos",
        "file_path",
        "source_file",
        "target_file",
        "is_binary_file",
        "programming_language",
    ]
    assert rows(patches_df, *columns, "source_timestamp") == [
        (0, "src/buf.c", "a/src/buf.c", "b/src/buf.c", False, "C", None),
        (1, "old.sql", "a/old.sql", "/dev/null", False, "SQL", "2020-01-01 10:00:00"),
        (2, "b.py", "a/a.py", "b/b.py", False, "Python", None),
        (3, "logo.png", "/dev/null", "b/logo.png", True, "Unknown", None),
    ]


def test_hunk_rows_treats_header_like_code_as_content(spark):
    hunks_df = diffs.hunk_rows(parse_changed_files(spark, DIFF))
    range_columns = ["source_start", "source_length", "target_start", "target_length"]
    assert rows(
        hunks_df,
        "file_pos",
        "hunk_pos",
        *range_columns,
        "section_header",
        "hunk_length",
        "code_before",
    ) == [
        (
            0,
            0,
            10,
            3,
            10,
            4,
            "int copy(char *s)",
            5,
            "char b[8];\nstrcpy(b, s);\nreturn 0;\n",
        ),
        (0, 1, 40, 1, 41, 1, "", 2, "int n; diff --git a/x b/x\n"),
        (1, 0, 1, 2, 0, 0, "", 3, "-- open to all\nnew file mode\n"),
    ]
    assert rows(hunks_df.filter("hunk_pos = 1"), "hunk", "target_marked") == [
        (
            "@@ -40,1 +41,1 @@\n-int n; diff --git a/x b/x\n+@@ -1 +1 @@\n",
            ["+@@ -1 +1 @@\n"],
        )
    ]


def test_computes_commit_change_sizes(spark):
    mode_change_diff = (
        "diff --git a/run.sh b/run.sh\nold mode 100644\nnew mode 100755\n"
    )
    assert rows(
        commit_change_sizes(parse_changed_files(spark, DIFF, mode_change_diff))
    ) == [
        ("u0000", 4, 1, 1, 1, 1, 3, 3, 4, "C"),
        ("u0001", 1, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_parses_edge_case_file_names(spark):
    cases = {
        "a/my file.c b/my file.c\n": ("a/my file.c", "my file.c"),
        "a/plan b/x.c b/plan b/x.c": ("a/plan b/x.c", "plan b/x.c"),
        "a/p b/x.c b/q b/y.c\nrename from p b/x.c\nrename to q b/y.c\n": (
            "a/p b/x.c",
            "q b/y.c",
        ),
        "a/old name b/new name\n": ("a/old name", "new name"),
        "a/é🙂.c b/é🙂.c\n": ("a/é🙂.c", "é🙂.c"),
        '"a/caf\\303\\251\\t\\".c" "b/caf\\303\\251\\t\\".c"\n': (
            'a/café\t".c',
            'café\t".c',
        ),
        'a/cafe.c "b/caf\\303\\251.c"\n': ("a/cafe.c", "café.c"),
        "x.c y.c\n": ("x.c", "y.c"),
    }
    files_df = parse_changed_files(spark, *[f"diff --git {header}" for header in cases])
    assert [
        row[1:] for row in rows(files_df, "url", "source_file", "file_path")
    ] == list(cases.values())


def test_duplicate_paths_get_distinct_deterministic_ids(spark):
    duplicate_path_diff = samples.make_single_file_diff("a.c") * 2
    file_ids = rows(parse_changed_files(spark, duplicate_path_diff), "file_id")
    assert len(set(file_ids)) == 2
    assert file_ids == rows(
        diffs.hunk_rows(parse_changed_files(spark, duplicate_path_diff)), "file_id"
    )


def test_assigns_diff_validation_status(spark):
    valid_diff = samples.make_single_file_diff("a.c", hunks=2)
    cases = {
        None: ("missing", 0, 0),
        "": ("no_file", 0, 0),
        "<html>\rdiff --git a/x b/x\n@@ -1 +1 @@\n": ("no_file", 0, 0),
        valid_diff: ("ok", 1, 2),
        valid_diff.rstrip("\n"): ("ok", 1, 2),
        valid_diff + "\nstray text\n@@ -x +y @@\n": ("ok", 1, 2),
        valid_diff + valid_diff[: valid_diff.rindex("+new")]: ("count_mismatch", 2, 4),
        valid_diff + " one line too many\n": ("count_mismatch", 1, 2),
        valid_diff.replace("-1,1", "-1,99999999999"): ("count_mismatch", 1, 2),
    }
    commits_df = diffs.validate_commits(
        samples.create_commit_text_df(
            spark, {f"u{index}": diff for index, diff in enumerate(cases)}
        )
    )
    assert [
        row[1:] for row in rows(diffs.summarize_diff_validation(commits_df))
    ] == list(cases.values())
    assert rows(diffs.changed_files(commits_df), "url") == [("u3",), ("u4",), ("u5",)]


def test_hunks_and_lines_round_trip_random_diffs(spark):
    rng = random.Random(3)
    tokens = [
        "x",
        "é🙂",
        " ",
        "\t",
        "\r",
        " ",
        "\x85",
        "+",
        "-",
        "\\",
        "@@ -1 +1 @@",
        "diff --git a/x b/x",
    ]

    def generate_line():
        return "".join(rng.choices(tokens, k=rng.randrange(4))) + "\n"

    def mutate_lines(old):
        return [
            generate_line() if rng.random() < 0.1 else text
            for text in old
            if rng.random() > 0.05
        ] + [generate_line()]

    old_files = [[generate_line() for _ in range(rng.randrange(40))] for _ in range(60)]
    new_files = [mutate_lines(old) for old in old_files]
    texts = [
        "diff --git a/f b/f\n" + "".join(difflib.unified_diff(old, new, n=2))
        for old, new in zip(old_files, new_files)
    ]
    files_df = parse_changed_files(spark, *texts)

    patched_files = [list(old) for old in old_files]
    for hunk in reversed(
        diffs.hunk_rows(files_df).orderBy("url", "hunk_pos").collect()
    ):
        lines = patched_files[int(hunk.url[1:])]
        start = hunk.source_start - bool(hunk.source_length)
        assert "".join(lines[start : start + hunk.source_length]) == hunk.code_before
        assert "".join(hunk.target_lines) == hunk.code_after
        lines[start : start + hunk.source_length] = hunk.target_lines
    assert patched_files == new_files

    positions_by_hunk = {}
    for row in diffs.explode_diff_lines(files_df).collect():
        positions_by_hunk.setdefault((row.url, row.hunk_pos), []).append(row.line_pos)
        for line_number, files, absent_kind in (
            (row.source_line, old_files, "added"),
            (row.target_line, new_files, "removed"),
        ):
            assert (line_number is None) == (row.kind == absent_kind)
            assert (
                line_number is None
                or files[int(row.url[1:])][line_number - 1] == row.line_text
            )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_hunk.values()
    )


def test_extracts_commit_subject(spark):
    cases = {
        "From: a\nSubject: [PATCH] Fix overflow\n in copy\n": "[PATCH] Fix overflow",
        "Subject: \nSubject: second \r\n": "second \r",
        "x\rSubject: not at a line start\nsubject: lower case": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, commit_subject, cases) == list(cases.values())


def test_detects_language_from_file_extension(spark):
    paths = ["a/B.H", "x.test.tsx", "go", "lib.rs", "Makefile", "v1.c/README"]
    assert evaluate(spark, language, paths) == [
        "C",
        "TypeScript with JSX",
        "Go",
        *["Unknown"] * 3,
    ]
    assert evaluate(spark, lambda path: language(path, {"rs": "Rust"}), ["lib.rs"]) == [
        "Rust"
    ]
