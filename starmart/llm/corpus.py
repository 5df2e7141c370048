"""Shared schema conventions and helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Both are nullable, ids and
entire rows may be duplicated, and other columns may have any name. Null text is treated as empty.

Texts are never truncated, and an empty corpus produces an empty result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitise_text(text: Column | str) -> Column:
    """Make text safe for Python workers by replacing nulls and invalid UTF-8."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so results do not depend on the Unicode version or locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str) -> Column:
    """Tokenise text into an ordered array of words, lowercasing A-Z."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0
    )


def sha256_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by ``doc_id``, nulls last."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep the first row per ``key`` by :func:`doc_id_sort_key`, using map-side aggregation."""
    rows = docs.select(
        key.alias("key"), doc_id_sort_key().alias("order"), F.struct("*").alias("row")
    )
    return (
        rows.groupBy("key").agg(F.min_by("row", "order").alias("row")).select("row.*")
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a stable holdout fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
