"""Per-file validation and schema inference for CSV exports before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.etl.cleaning import DEFAULT_RULES, REQUIRED_COLUMNS, CleaningRules
from starmart.functions.dates import KNOWN_DATE_FORMATS, try_date
from starmart.functions.numbers import is_number, try_whole_number
from starmart.functions.text import MISSING_TOKENS, null_if_missing
from starmart.schemas import SALES_COLUMNS
from starmart.sources.csv_exports import with_sales_columns

_MAX_NAMES_IN_MESSAGE = 10
# Cheap prefilter that excludes most text: numbers and dates contain no letters except e, E and T.
_NUMERIC_LIKE_PATTERN = r"\A[\P{L}eET]*+\z"


class ExportsRefusedError(ValueError):
    """Raised when files fail validation during a strict load."""


def validate_files(
    file_names: DataFrame, lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one validation result per file, given the file listing and the numbered lines.

    A file is rejected if its header lacks a sales column, a record has more fields than the header,
    or an otherwise valid record has a non-integer ID. Records with fewer fields are allowed.
    ``unclosed_quotes`` counts the lines that end inside a quoted field.
    """
    is_record = F.col("record_no") > 0
    field_count_diff = F.size("fields") - F.size("header")
    missing_columns = F.array_except(F.lit(list(SALES_COLUMNS)), "header")
    has_id, has_price, has_date = (
        F.isnotnull(rules.values[name]) for name in REQUIRED_COLUMNS
    )
    has_invalid_id = F.isnotnull("order_id") & ~has_id & has_price & has_date
    counts = (
        with_sales_columns(lines, rules.missing_tokens)
        .groupBy("file_name")
        .agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & (field_count_diff < 0)).alias("short_records"),
            F.count_if(is_record & (field_count_diff > 0)).alias("long_records"),
            F.max(F.when(~is_record, F.size(missing_columns)))
            .cast("long")
            .alias("missing_columns"),
            F.count_if(is_record & has_invalid_id).alias("bad_ids"),
            F.count_if("is_unclosed").alias("unclosed_quotes"),
        )
    )
    error_count = F.col("missing_columns") + F.col("long_records") + F.col("bad_ids")
    return (
        file_names.join(counts, "file_name", "left")
        .fillna({"missing_columns": len(SALES_COLUMNS)})
        .fillna(0)
        .withColumn("accepted", error_count == 0)
    )


def filter_invalid_files(validation_results: DataFrame) -> DataFrame:
    """Return the files that fail a strict load because they are rejected or have unclosed quotes."""
    return validation_results.filter("NOT accepted OR unclosed_quotes > 0")


def require_valid_files(validation_results: DataFrame) -> None:
    """Raise :class:`ExportsRefusedError` if :func:`filter_invalid_files` returns any files."""
    invalid_files = (
        filter_invalid_files(validation_results)
        .orderBy("file_name")
        .take(_MAX_NAMES_IN_MESSAGE)
    )
    if invalid_files:
        names = ", ".join(row.file_name for row in invalid_files)
        raise ExportsRefusedError(f"Some exports fail validation, among them: {names}")


def infer_schema(
    lines: DataFrame,
    min_match_ratio: float = 0.9,
    date_formats: Sequence[str] = KNOWN_DATE_FORMATS,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Infer the type of each column of each file from all of its values.

    Tries ``date`` (in each of ``date_formats``), ``bigint`` and ``decimal`` in order, and picks the
    first that matches at least ``min_match_ratio`` of the non-missing values, falling back to
    ``string``. The threshold keeps a few malformed values from making a price column a string.
    ``misfit_values`` counts the values that would be lost when loading with the inferred type.
    """
    value = F.col("value")
    numeric_like = F.col("figures")
    is_record = F.col("record_no") > 0
    cells = (
        lines.select("*", F.posexplode("header").alias("index", "column_name"))
        .withColumn("value", F.when(is_record, F.get("fields", "index")))
        .withColumn("value", null_if_missing(value, missing_tokens))
        .withColumn("figures", F.when(value.rlike(_NUMERIC_LIKE_PATTERN), value))
        .withColumn("number", F.when(is_number(numeric_like), value))
    )
    candidates = F.array(
        *(
            _type_candidate("date", F.count(try_date(numeric_like, [fmt])), fmt)
            for fmt in date_formats
        ),
        _type_candidate("bigint", F.count(try_whole_number(F.col("number")))),
        _type_candidate("decimal", F.count("number")),
    )
    column_stats = cells.groupBy("file_name", "index", "column_name").agg(
        candidates.alias("fits"),
        F.count(value).alias("present_values"),
        F.count_if(is_record & value.isNull()).alias("missing_values"),
    )
    non_null_count = F.col("present_values")
    min_matches = F.greatest(non_null_count * min_match_ratio, F.lit(1))
    first_match = F.get(
        F.filter("fits", lambda candidate: candidate["values"] >= min_matches), 0
    )
    return column_stats.withColumn(
        "fit", F.coalesce(first_match, _type_candidate("string", non_null_count))
    ).select(
        "file_name",
        (F.col("index") + 1).cast("long").alias("position"),
        "column_name",
        "fit.inferred_type",
        "fit.date_format",
        "present_values",
        "missing_values",
        (non_null_count - F.col("fit.values")).alias("misfit_values"),
    )


def _type_candidate(
    type_name: str, match_count: Column, date_format: str | None = None
) -> Column:
    """Build a struct of a candidate type and the number of values that match it."""
    return F.struct(
        F.lit(type_name).alias("inferred_type"),
        F.lit(date_format).cast("string").alias("date_format"),
        match_count.alias("values"),
    )
