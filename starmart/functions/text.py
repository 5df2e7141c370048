"""Normalise missing values, whitespace and letter case in string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ '-][A-Z][a-z]*+)*+\z"


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace empty strings and exact, case-sensitive matches of ``tokens`` with null."""
    return F.when(~text.isin("", *tokens), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise each run of letters: ``d'ARVEL-reach`` becomes ``D'Arvel-Reach``.

    ``initcap`` starts a new word only after a space.
    """
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(runs, _capitalise_letters), "")


def standard_spelling(text: Column) -> Column:
    """Trim and title-case a string. Most values are already normalised and skip both steps."""
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        title_case(strip_whitespace(text))
    )


def _capitalise_letters(run: Column) -> Column:
    capitalised = F.concat(
        F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))
    )
    return F.when(run.rlike(r"\A\p{L}"), capitalised).otherwise(run)
