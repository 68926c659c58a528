import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from patchmine.llm.cli import main
from patchmine.llm.context_tree import (
    ContextTree,
    compute_code_lengths,
    count_ngrams,
    score_texts,
)
from patchmine.llm.key_tables import sum_over_keys
from patchmine.llm.queries import language_model_scores
from patchmine.llm.unigrams import train_unigrams
from tests.helpers import rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
)

TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    "ab" * 300,
    *(generate_text(seed, 60).title() for seed in range(12)),
]
TRAINING_TEXTS = [text for doc_id, text in enumerate(TEXTS) if doc_id % 4 != 1]


def trains():
    return col("doc_id") % 4 != 1


def train_and_score(df, depth: int = 4):
    ngrams = count_ngrams(df, trains(), depth)
    return ContextTree.train(ngrams).price(ngrams)


class SequentialCoder:
    """Reference bit-by-bit context-tree weighting (CTW), tracking each node's ratio of local to split probability."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_ratios = defaultdict(float)

    def code(self, text: str | None, learn: bool) -> float:
        data = b"\xff" * self.depth + lowercase_ascii(text).encode() + b"\xff"
        length = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (bits[:bit_index], data[pos - depth : pos])
                    for depth in range(self.depth, -1, -1)
                ]
                length -= math.log2(
                    self._probability(path, int(bits[bit_index]), learn)
                )
        return length

    def _probability(self, path: list, bit: int, learn: bool) -> float:
        weighted_prob = None
        for node in path:
            local_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            weight = 0.5 + 0.5 * math.tanh(self.log_ratios[node] / 2)
            child_prob = weighted_prob or local_prob
            weighted_prob = weight * local_prob + (1 - weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.log_ratios[node] += math.log(local_prob / child_prob)
        return weighted_prob


def reference_code_lengths(
    training_texts: list, texts: list, depth: int
) -> list[float]:
    coder = SequentialCoder(depth)
    for text in training_texts:
        coder.code(text, learn=True)
    return [coder.code(text, learn=False) for text in texts]


@pytest.mark.parametrize(
    "depth, broadcast_keys", [(2, 0), (3, 10**6), (4, 200), (6, 200)]
)
def test_code_lengths_match_sequential_coder(spark, depth, broadcast_keys):
    df = documents(spark, enumerate(TEXTS))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        results = rows(
            sum_over_keys(df, train_and_score(df, depth), broadcast_keys=broadcast_keys)
        )
    assert [row[1] for row in results] == [
        len((text or "").encode()) + 1 for text in TEXTS
    ]
    assert [row[2] for row in results] == pytest.approx(
        reference_code_lengths(TRAINING_TEXTS, TEXTS, depth), rel=1e-9
    )


def test_saved_model_matches_sequential_coder_on_unseen_texts(spark, tmp_path):
    unseen = [
        generate_text(99, 80),
        generate_text(3, 40)[::-1],
        "\x00ЖЖ ☃ ~~",
        "",
        None,
    ]
    train_dir, test_dir, model_dir, scores_dir = (
        str(tmp_path / name) for name in ("old", "new", "model", "scores")
    )
    documents(spark, enumerate(TRAINING_TEXTS)).write.parquet(
        f"{train_dir}/documents.parquet"
    )
    documents(spark, enumerate(unseen)).write.parquet(f"{test_dir}/documents.parquet")
    main(
        [
            "train-language-model",
            "--data",
            train_dir,
            "--output",
            model_dir,
            "--depth",
            "3",
        ]
    )
    main(
        [
            "score-texts",
            "--data",
            test_dir,
            "--output",
            scores_dir,
            "--model",
            model_dir,
        ]
    )
    bits = [bits for _, bits in rows(spark.read.parquet(scores_dir), "doc_id", "bits")]
    assert bits == pytest.approx(
        reference_code_lengths(TRAINING_TEXTS, unseen, 3), rel=1e-9
    )


def test_query_scores_held_out_documents_without_training_on_them(spark, tmp_path):
    documents(spark, enumerate(TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(TEXTS))
    ]
    lengths = reference_code_lengths(
        [text for text, is_held_out in zip(TEXTS, held_out) if not is_held_out],
        TEXTS,
        4,
    )
    _, flags, scores = zip(
        *rows(
            language_model_scores(spark, str(tmp_path)), "doc_id", "held_out", "score"
        )
    )
    assert any(held_out) and list(flags) == held_out
    assert scores == pytest.approx(
        [-bits * math.log10(2) for bits in lengths], rel=1e-9
    )


def test_unigram_scores_match_reference_counts(spark):
    def tokenize(text):
        return [*split_on_whitespace(lowercase_ascii(text)), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    df = documents(spark, enumerate(TEXTS))
    model, total = train_unigrams(df, trains())
    assert total == counts.total()
    for doc_id, n_tokens, n_known, score in rows(
        sum_over_keys(df, model, broadcast_keys=30)
    ):
        token_counts = [counts[token] for token in tokenize(TEXTS[doc_id])]
        assert (n_tokens, n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert score == pytest.approx(
            sum(
                math.log10((count + 1) / (total + len(counts) + 1))
                for count in token_counts
            )
        )


def test_unseen_prose_costs_fewer_bits_than_junk_and_duplicates_are_scored_separately(
    spark,
):
    text = generate_text(1, 200)
    df = documents(
        spark,
        [
            (0, generate_text(0, 300_000)),
            (1, text),
            (1, text),
            (None, text),
            (5, text[::-1]),
        ],
    )
    results = rows(
        compute_code_lengths(df, train_and_score(df)), "doc_id", "bits_per_byte"
    )
    null_id_cost, _, first_cost, second_cost, junk_cost = (cost for _, cost in results)
    assert null_id_cost == pytest.approx(first_cost) == second_cost
    assert first_cost < 2 and junk_cost > 6


def test_untrained_model_costs_eight_bits_per_byte(spark):
    df = documents(spark, [(1, "é")])
    empty_df = documents(spark, [])
    assert collect_by_id(compute_code_lengths(df, train_and_score(df)))[1][
        "bits"
    ] == pytest.approx(24)
    untrained = ContextTree.from_rows(
        ContextTree.train(count_ngrams(empty_df, depth=2)).rows
    )
    assert collect_by_id(score_texts(df, untrained))[1]["bits"] == pytest.approx(24)
    empty_costs = train_and_score(empty_df)
    assert (
        compute_code_lengths(
            empty_df, empty_costs, train_unigrams(empty_df, trains())[0]
        ).count()
        == 0
    )
    with pytest.raises(PySparkException, match="not counted over these documents"):
        compute_code_lengths(df, empty_costs).collect()
