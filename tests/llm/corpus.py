"""Small synthetic corpora and reference tokenizers for testing the operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    text_hash row node piece document lines dropped kept score words n_words matches size bucket component limits kind
    digest shingle position held_out toxic host rule payload length sequence_id a.b
""".split()

# Synthetic edge cases: no words, unusual whitespace, non-ASCII uppercase letters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ÉCOLE İ école\u00a0x\u2028y \x00\x1c 😀",
    "w" * 100_000 + " end",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = (
        "an ber co dé en fo gal hi in jo ka lu men no ost pri qua re sto tion".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, lang string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).coalesce(3)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def letter_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}
