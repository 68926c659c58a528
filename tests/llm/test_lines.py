import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from patchmine.llm.cli import main
from patchmine.llm.line_index import LineIndex, PersistentLineIndex
from patchmine.llm.lines import CorpusIncrement, dedupe_lines, drop_repeated_lines
from tests.helpers import create_df, rows, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lowercase_ascii, generate_text


def reference_deduplicate_lines(
    texts: list, min_length: int, min_documents: int
) -> list[tuple]:
    def normalize(line):
        return lowercase_ascii(line).strip(" \t\n\v\f\r")

    doc_lines = [(text or "").split("\n") for text in texts]
    ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for line in lines:
            ids_by_line[normalize(line)].add(doc_id)
    owners = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    deduped = [
        [line for line in lines if owners.get(normalize(line), i) == i]
        for i, lines in enumerate(doc_lines)
    ]
    return [
        (i, len(doc_lines[i]), len(doc_lines[i]) - len(lines), "\n".join(lines))
        for i, lines in enumerate(deduped)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_deduplication_matches_reference_for_any_batch_count(
    spark, no_broadcasts, batches
):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 2) for seed in range(90)]
    line_pool += ["hot line é", "ééééé", "éééééé", "\u00a0hot line é", ""] * 8
    formatters = [str, str.upper, " \t{}\r".format, "{}\x1f".format]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 12))
        for n in range(120)
    ]
    texts += EDGE_CASE_TEXTS
    deduped = dedupe_lines(
        documents(spark, enumerate(texts)),
        min_length=6,
        min_documents=3,
        batches=batches,
    )
    assert rows(
        deduped, "document.doc_id", "n_lines", "n_dropped", "kept_text"
    ) == reference_deduplicate_lines(texts, 6, 3)
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_handles_null_ids_duplicate_rows_and_emptied_documents(spark):
    data = [
        (1, "menu\nrare"),
        (1, "menu\nrare"),
        (1, "own\nmenu"),
        (2, "menu\n "),
        (3, "menu\nMenu"),
    ]
    data += [(None, "menu\nrare"), (4, None)]
    df = documents(spark, data).withColumn("n_chars", lit(-1).cast("long"))
    deduped = drop_repeated_lines(df, min_length=4, min_documents=2, batches=2)
    assert deduped.dtypes == df.dtypes
    assert rows(deduped, "doc_id", "text", "n_chars") == [
        (None, "menu\nrare", -1),
        (1, "own", 3),
        (1, "rare", 4),
        (1, "rare", 4),
        (3, "menu\nMenu", -1),
        (4, None, -1),
    ]


def test_handles_text_with_many_lines_and_empty_input(spark):
    df = documents(spark, [(1, "menu\nx\n" * 100_000), (2, "menu")])
    deduped = dedupe_lines(df, 4, 2, batches=1)
    assert rows(deduped, "n_dropped", "kept_text") == [
        (0, "menu"),
        (100_000, "x\n" * 100_000),
    ]
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_compacts_full_levels_and_merges_runs_without_shuffle(spark):
    schema = "doc_id long, hash_high long, hash_low long"
    with LineIndex(spark, runs_per_level=2) as index:
        for batch in range(5):
            index.add(
                create_df(
                    spark,
                    schema,
                    [(batch, 0, 0), (batch, 0, 0), (batch, 1, batch // 2)],
                )
            )
        assert [len(level) for level in index.levels] == [1, 0, 1]
        assert rows(index.lines()) == [
            (0, 0, 5, 0),
            (1, 0, 2, 0),
            (1, 1, 2, 2),
            (1, 2, 1, 4),
        ]

        unseen = index.unseen(create_df(spark, schema, [(9, 1, 2), (9, 1, 3)]))
        plan = unseen._jdf.queryExecution().executedPlan().toString()
        assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
        assert rows(unseen, "hash_low") == [(3,)]


def test_incremental_deduplication_uses_earlier_increments_and_is_idempotent(
    spark, tmp_path
):
    index_dir = str(tmp_path / "it's an index 100%")
    menu = "menu " * 10
    rare = "rare " * 10

    def process_increment(name, data, **options):
        deduped = drop_repeated_lines(
            documents(spark, data),
            batches=1,
            delivery=CorpusIncrement(index_dir, name),
            **options,
        )
        return rows(deduped, "doc_id", "text")

    may_rows = [
        (1, f"{menu}\n{rare}"),
        (2, f"{menu}\n{rare}"),
        (3, f"{menu}\n{rare}"),
        (4, None),
    ]
    assert process_increment("may", may_rows) == may_rows
    june_df = documents(spark, [(5, f"{menu}\n{rare}"), (6, f"own\n{menu}")])
    june_df.write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        main(
            [
                "delivery",
                "--data",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
                "--index",
                index_dir,
                "--name",
                "june",
            ]
        )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "doc_id", "text") == [
        (5, rare),
        (6, "own"),
    ]
    assert process_increment("may", may_rows) == may_rows
    with pytest.raises(ValueError, match="at least 40"):
        process_increment("july", [], min_length=10)
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_ignores_unsaved_increments_and_reads_saved_runs_without_shuffle(
    spark, tmp_path
):
    batch = create_df(spark, "doc_id long, hash_high long, hash_low long", [(1, 7, 7)])
    with PersistentLineIndex(
        spark, str(tmp_path), "a", 40
    ) as first, PersistentLineIndex(spark, str(tmp_path), "b", 40) as concurrent:
        first.add(batch)
        first.save()
        with pytest.raises(FileExistsError):
            concurrent.save()
    with PersistentLineIndex(spark, str(tmp_path), "b", 40) as unsaved:
        unsaved.add(batch)
    with PersistentLineIndex(spark, str(tmp_path), "b", 40) as index:
        assert not index.is_saved and rows(index.lines()) == [(7, 7, 1, 1)]
        assert (
            index.unseen(batch)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )
