"""Tests for the built-in queries and the corpus pipeline, using the sample tables."""

import shutil
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patchmine.llm import queries, queries_sql
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    letter_words,
    generate_text,
)
from tests.llm.test_packing import count_valid_sequences, get_tokenizer_path


def sample(data_dir, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "deduplicated_lines",
        "benchmark_overlap",
        "near_duplicate_groups",
    ],
)
def test_queries_match_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir / table}.parquet')"
            )
        expected = connection.sql(
            getattr(queries_sql, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(data_dir)).toArrow(), expected)


def test_base_license_notices_match_phrase_positions(spark, data_root):
    labels = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    results = collect_by_id(queries.license_notices(spark, str(data_root / "sf0.01")))
    for document in sample(data_root / "sf0.01", "documents"):
        words, row = letter_words(document["text"]), results[document["doc_id"]]
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (2, 4)
            for pos in range(len(words) - n + 1)
        )
        matches = {pos: labels[ngram] for pos, ngram in ngrams if ngram in labels}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(",")) and bool(
            row["score"]
        ) == bool(row["labels"])


def test_detects_toxic_documents_in_held_out_set(spark, data_root):
    results = collect_by_id(queries.toxicity_scores(spark, str(data_root / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in results.items()
    )
    held_out = [
        label
        for label in sample(data_root / "sf0.1", "labels")
        if results[label["doc_id"]]["held_out"]
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                results[label["doc_id"]]["predicted"]
                for label in held_out
                if label["toxic"] == toxic
            ]
        )
        for toxic in (0, 1)
    )
    assert false_positive_rate < 0.01 and recall > 0.9


def test_quality_verdicts_match_labels(spark, data_root):
    results = collect_by_id(queries.quality_verdicts(spark, str(data_root / "sf0.01")))
    labels = [
        label
        for label in sample(data_root / "sf0.01", "labels")
        if not results[label["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [results[label["doc_id"]]["kept"] == label["quality"] for label in labels]
        )
        > 0.98
    )


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    footer = generate_text(99, 12)
    benchmark_text = sample(data_root / "sf0.001", "benchmark")[0]["text"]
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(8)}
    data = [(doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()]
    data += [
        data[0],
        (20, clean_texts[1] + " more"),
        (21, f"{generate_text(21, 200)} {benchmark_text}"),
    ]
    data += [(22, generate_text(22, 99).replace(" ", "$$ "))]
    df = documents(spark, [*data, *((None, text) for text in EDGE_CASE_TEXTS)])
    df.write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(data_root / "sf0.001" / "benchmark.parquet", tmp_path)

    sequences_df = corpus_pipeline.write_sequences(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    *stage_dfs, packed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == df.dtypes for stage_df in stage_dfs)
    assert [
        [doc_id for (doc_id,) in rows(stage_df, "doc_id")] for stage_df in stage_dfs
    ] == [
        [0, *clean_texts, 20, 21],
        [0, *clean_texts, 20, 21],
        [*clean_texts, 21],
        [*clean_texts],
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = {**clean_texts, 7: data[7][1]}
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert rows(packed_df, "doc_id", "ids_crc32") == [
        (doc_id, zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert count_valid_sequences(packed_df, 4096) == -(
        -sum(map(len, tokens_by_doc.values())) // 4096
    )
    sequence_rows = rows(sequences_df, "doc_ids", "ids")
    assert sorted(doc_id for doc_ids, _ in sequence_rows for doc_id in doc_ids) == list(
        tokens_by_doc
    )
    assert all(
        np.frombuffer(ids, "<u4").tolist() == sum(map(tokens_by_doc.get, doc_ids), [])
        for doc_ids, ids in sequence_rows
    )
