"""Parse numeric strings exactly, returning null for invalid input.

A valid number is ASCII digits with an optional sign, decimal point, exponent and surrounding
spaces. For a dirty feed, a plain cast is both too lenient (``12f`` and ``inf`` pass as doubles) and
too strict (``7.0`` fails as a long).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++\.?[0-9]*+\z"
_MANTISSA_PATTERN = r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)"
_POSITIONAL_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE]([+-]?[0-9]++) *+\z"


def is_number(text: Column) -> Column:
    """Check whether the string is a valid number, regardless of magnitude."""
    return text.rlike(_POSITIONAL_PATTERN) | text.rlike(_SCIENTIFIC_PATTERN)


def try_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse as ``dtype``, rounding half away from zero to its scale. Null on overflow."""
    return _rewrite_unless_matches(
        _PLAIN_DECIMAL_PATTERN, text, _expand_scientific_notation
    ).try_cast(dtype)


def try_whole_number(text: Column) -> Column:
    """Parse a whole number as a long: ``007`` and ``7.0`` become 7, ``7.5`` becomes null."""
    return _parse_integer_part(text, fraction="0*")


def try_truncated_number(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero: ``-2.7`` becomes -2."""
    return _parse_integer_part(text, fraction="[0-9]*")


def _parse_integer_part(text: Column, fraction: str) -> Column:
    # Strip the fraction from the string, since a decimal cast would round a long fraction first.
    def strip_fraction(number: Column) -> Column:
        pattern = rf"\A(?<sign>[+-]?)([0-9]*)\.{fraction}\z"
        return F.regexp_replace(
            _expand_scientific_notation(number), pattern, "${sign}0$2"
        )

    return _rewrite_unless_matches(
        _PLAIN_INTEGER_PATTERN, text, strip_fraction
    ).try_cast("long")


def _rewrite_unless_matches(
    pattern: str, text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Return ``text`` unchanged if it matches ``pattern`` (the common case), otherwise rewrite it.

    The rewrite runs in a higher-order function, which Spark excludes from codegen. Inlining it for
    several columns generates a method too large to JIT-compile and makes cleaning four times slower.
    """
    return F.when(
        ~text.rlike(pattern), F.transform(F.array(text), rewrite)[0]
    ).otherwise(text)


def _expand_scientific_notation(text: Column) -> Column:
    """Convert a numeric string to positional notation: ``1.5e2`` becomes ``150.0``."""
    sign, int_part, fraction, exponent = (
        F.regexp_extract(text, _SCIENTIFIC_PATTERN, i) for i in (1, 2, 3, 4)
    )
    # Clamp the exponent so that input such as 1e999999999 stays cheap to expand. Beyond this
    # limit, the value overflows or underflows every target type anyway.
    max_shift = F.length(text) + 40
    shift = F.greatest(
        F.least(exponent.try_cast("double"), max_shift), -max_shift
    ).cast("int")
    zero = F.lit("0")
    digits = F.concat(F.repeat(zero, -shift), int_part, fraction, F.repeat(zero, shift))
    point_pos = F.length(int_part) + F.greatest(shift, F.lit(0)) + 1
    shifted = F.concat(sign, F.overlay(digits, F.lit("."), point_pos, 0))
    return F.when(text.rlike(_POSITIONAL_PATTERN), F.trim(text)).when(
        text.rlike(_SCIENTIFIC_PATTERN), shifted
    )
