"""A word unigram model with add-one smoothing, used as the baseline for the context tree model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log10, signum

from patchmine.llm.key_tables import KeyTable, count_keys
from patchmine.llm.words import NON_SPACE, tokenize_words
from patchmine.sources.scratch import Scratch

_END_OF_TEXT = 0


def train_unigrams(documents: DataFrame, is_train: Column) -> tuple[KeyTable, int]:
    """Train on the rows matching ``is_train`` and return the model and the number of training tokens.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is appended. Null text is
    treated as empty, and words are identified by hash. Summing the model's values over a text gives ``n_tokens``, the
    number of tokens seen in training (``n_known``), and the text's base-10 log-probability (``unigram_score``).
    """
    counts, totals = Scratch(documents.sparkSession).stage_and_measure(
        count_keys(documents, is_train, _tokenize),
        tokens=F.sum("trained"),
        distinct=count_if(col("trained") > 0),
    )
    num_tokens = totals["tokens"] or 0
    value_columns = {
        "n_known": signum("trained"),
        "unigram_score": log10(
            (col("trained") + 1) / (num_tokens + totals["distinct"] + 1)
        ),
    }
    return (
        KeyTable(
            _tokenize,
            "n_tokens",
            counts.withColumns(value_columns),
            tuple(value_columns),
        ),
        num_tokens,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_words(texts, NON_SPACE)
    keys = np.insert(
        (words.hashes() >> 2).view(np.int64), words.borders[1:], _END_OF_TEXT
    )
    return keys, words.borders + np.arange(len(words.borders))
