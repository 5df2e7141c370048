"""Texts for the corpus operators. All of them are made up for the tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import make_df

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "row",
    "key",
    "key_hash",
    "block",
    "digest",
    "score",
    "count",
    "words",
    "node",
    "group",
    "ids",
    "host",
    "part",
    "n_tokens",
    "position",
    "_salt",
    "_slice",
    "_place",
    "a.b",
)
# Tokenizer edge cases: contractions, whitespace, scripts, combining marks and special tokens.
TRICKY_PARTS = (
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "\x00",
    "'",
    "'",
    "s",
    "t",
    "m",
    "d",
    "r",
    "v",
    "e",
    "l",
    "ll",
    "S",
    "the",
    "ing",
    "7",
    "2024",
    "½",
    "٣",
    "!",
    "...",
    "é",
    "e\u0301",
    "日本語",
    "привет",
    "😀",
    "\U00010d4a",
    "\ufeff",
    "<|endoftext|>",
    "<|endof",
    "aaaa",
)


def corpus(spark: SparkSession, docs) -> DataFrame:
    """Build a DataFrame with up to three partitions from ``(doc_id, text)`` pairs."""
    return make_df(spark, docs, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"e{rng.randrange(10**9)}"
    return " ".join(tokens)


def tricky_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TRICKY_PARTS, k=rng.randrange(25))) for _ in range(count)
    ]


def long_texts() -> list[str]:
    """Return texts that exceed a worker's slice size or contain one very long pre-token."""
    return [
        random_text(1, 200_000, 500),
        "ab" * 20_000,
        " " * 30_000 + "x",
        "=" * 5_000,
        "7" * 5_000,
    ]
