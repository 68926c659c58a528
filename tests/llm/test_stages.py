"""Test each pipeline stage in isolation, on rows that upstream stages would normally filter out."""

import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import count_valid_sequences

# Synthetic rows: three null or blank texts, a duplicate row, a very long text, and a null doc_id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    *[(4, generate_text(4, 80))] * 2,
    (5, generate_text(5, 30_000)),
    (None, generate_text(6, 80)),
]


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [3, 4, 5, 6]),
        ("line_dedup", [0, 1, 2, 3, 4, 5, 6]),
        ("minhash_near_dedup", [0, 1, 2, 3, 5, 6]),
        ("benchmark_decontamination", [0, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, data_root, name, staying
):
    df = documents(spark, EDGE_CASE_ROWS)
    expected_df = documents(spark, [EDGE_CASE_ROWS[i] for i in staying])
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, df, str(data_root / "sf0.001")
    )
    assert filtered_df.dtypes == df.dtypes
    assert rows(filtered_df) == rows(expected_df)


def test_packs_all_edge_case_rows(spark, data_root):
    packed_df = corpus_pipeline.pack(
        spark, documents(spark, EDGE_CASE_ROWS), str(data_root / "sf0.001")
    )
    first_pieces = rows(packed_df.filter("piece = 0"), "doc_id", "length")
    assert [doc_id for doc_id, _ in first_pieces] == [None, 1, 2, 3, 4, 4, 5]
    assert first_pieces[1:4] == [(1, 1), (2, 1), (3, 1)] and first_pieces[-1] == (
        5,
        4096,
    )
    assert count_valid_sequences(packed_df, 4096) > 1


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "text_hash",
    ]
    assert rows(packed_df) == []
