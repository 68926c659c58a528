import math

import numpy as np
import pytest

from patchmine.llm.toxicity import (
    FtrlConfig,
    ToxicityModel,
    train_ftrl,
    learn_weights,
    score_toxicity,
)
from tests.helpers import create_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic phrases. Except for the first, each differs from its non-toxic counterpart only in word order.
TOXIC_PHRASES = ["Nitwit", "get lost", "shut {} mouth"]
NON_TOXIC_PHRASES = ["", "lost get", "mouth {} shut"]


def make_labelled_text(doc_id: int) -> tuple[str, bool]:
    is_toxic = doc_id % 4 == 0
    phrase = (TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES)[doc_id % 3].format(
        generate_text(-doc_id, 1)
    )
    return (
        f"{generate_text(doc_id, 5 + doc_id % 200)} {phrase} {generate_text(doc_id + 5000, 3)}",
        is_toxic,
    )


def labels(spark, data):
    return create_df(spark, "doc_id long, toxic int", data)


@pytest.fixture(scope="module")
def model(spark):
    df = documents(
        spark, [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(900)]
    )
    labels_df = labels(
        spark, [(doc_id, int(make_labelled_text(doc_id)[1])) for doc_id in range(900)]
    )
    return ToxicityModel.from_table(learn_weights(df, labels_df, shard_bytes=250_000))


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = {doc_id: make_labelled_text(doc_id) for doc_id in range(1000, 1400)}
    scores = rows(
        score_toxicity(
            documents(
                spark, [(doc_id, text) for doc_id, (text, _) in held_out.items()]
            ),
            model,
        )
    )
    assert sum(
        (score >= 0.7) == held_out[doc_id][1] for doc_id, score in scores
    ) >= 0.99 * len(held_out)
    assert len(model.features) < 1000


def test_flags_single_toxic_word_at_end_of_long_text(spark, model):
    filler = "calm words " * 200_000
    df = documents(
        spark,
        [
            *((None, text) for text in EDGE_CASE_TEXTS),
            (1, filler),
            *[(2, filler + "NITWIT!")] * 2,
        ],
    )
    flagged = [score >= 0.7 for _, score in rows(score_toxicity(df, model))]
    assert flagged == [False] * (len(EDGE_CASE_TEXTS) + 1) + [True] * 2


def test_flags_unseen_variants_of_learned_word(spark, model):
    df = documents(
        spark, [(1, "such nitwits"), (2, "sheer Nitwittery"), (3, "such nitrates")]
    )
    assert [score >= 0.7 for _, score in rows(score_toxicity(df, model))] == [
        True,
        True,
        False,
    ]


def test_handles_conflicting_unmatched_and_null_labels(spark):
    df = documents(spark, [(1, None), (2, "word"), (2, "word"), (None, "other")])
    labels_df = labels(spark, [(1, 1), (2, 0), (2, 1), (None, 0), (9, 0)])
    toxic_only_model = ToxicityModel.from_table(learn_weights(df, labels_df))
    assert toxic_only_model.bias > 0 and len(toxic_only_model.features) == 0
    untrained_model = ToxicityModel.from_table(
        learn_weights(df, labels(spark, [(1, None)]))
    )
    assert rows(score_toxicity(df, untrained_model), "score") == [(0.5,)] * 4
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0


def test_two_ftrl_steps_match_hand_computed_weights():
    config = FtrlConfig(alpha=1, beta=1, l1=0.25, l2=0, passes=1, dropout=0)
    weights = train_ftrl(
        [np.array([0, 1]), np.array([2])],
        np.array([2.0, 0.4, 1.0]),
        np.array([True, False]),
        config,
    )
    assert weights == pytest.approx([(1 - 0.25) / (1 + 1), 0, -0.5 / (1 + 0.5)])


def test_weights_match_reference_ftrl_implementation():
    rng = np.random.default_rng(0)
    config = FtrlConfig(alpha=0.5, beta=1, l1=2, l2=0.1, passes=1, dropout=0)
    feature_mask = rng.random((200, 30)) < 0.2
    values = np.append(rng.uniform(0.5, 2, 29), 1)
    feature_mask[:, -1], feature_mask[:, 0] = True, np.arange(200) % 2
    examples = list(map(np.flatnonzero, feature_mask))
    z = [0.0] * 30
    n = [0.0] * 30

    def compute_weight(i: int) -> float:
        l1 = config.l1 * (i < 29)
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return 0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator

    for feature_indices, label in zip(examples, feature_mask[:, 0]):
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * values[i] for i in feature_indices))
            )
            - label
        )
        for i in feature_indices:
            gradient = error * values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    expected = list(map(compute_weight, range(30)))
    assert (
        train_ftrl(examples, values, feature_mask[:, 0], config)
        == pytest.approx(expected)
        and expected.count(0) > 10
    )


def test_learns_rare_insults_identically_across_shard_counts(spark):
    # 100 synthetic insults, each appearing 20 times in the training set.
    insults = [f"{i:02d}zq" for i in range(100)]
    data = [
        (n, f"{generate_text(n, 8)} {insults[n // 3 % 100] * (n % 3 == 0)}")
        for n in range(6300)
    ]
    df = documents(spark, data)
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(6000)])
    total_bytes = sum(len(text.encode()) for _, text in data)
    single_shard_df, *multi_shard_dfs = (
        learn_weights(df, labels_df, shard_bytes=total_bytes // n_shards)
        for n_shards in (1, 9, 32)
    )
    assert all(
        rows(weights_df) == rows(single_shard_df) for weights_df in multi_shard_dfs
    )
    held_out_scores = rows(
        score_toxicity(
            df.filter("doc_id >= 6000"), ToxicityModel.from_table(single_shard_df)
        )
    )
    assert all((score >= 0.7) == (doc_id % 3 == 0) for doc_id, score in held_out_scores)
