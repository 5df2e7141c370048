"""Read a folder of CSV exports with differing headers, preserving record order.

Spark's CSV reader applies one header to all files and does not track record positions. This module
reads the files as splittable text, so a large file is spread across many tasks. The first scan
counts the lines in each split and captures each file's header; the second numbers and parses the
lines within their input partitions. Lines are not copied or shuffled, except in multi-line records.
"""

import json
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.csv_fields import (
    has_unclosed_quote,
    split_fields,
    strip_byte_order_mark,
)
from starmart.functions.text import MISSING_TOKENS, null_if_missing
from starmart.operators.joins import join_on, lookup_join
from starmart.operators.sizing import estimated_bytes
from starmart.schemas import SALES_COLUMNS
from starmart.sources.export_listing import export_paths, file_name
from starmart.sources.scratch import materialise
from starmart.sources.spanning_records import SPLIT, join_spanning_lines

# Broadcast threshold, as size on disk. At five integers per split, it covers over 100 TB of input.
MAX_BROADCAST_BYTES = 64 << 20
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_exports(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a folder or a single file as :func:`sales_records`. Fail if the path does not exist."""
    return sales_records(read_lines(spark, path, multi_line), missing_tokens)


def read_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a folder or a single file as :func:`numbered_lines`.

    With ``multi_line``, quoted fields may contain line breaks, at the cost of extra scans.
    """
    lines = _read_text_with_fixed_splits(spark, export_paths(spark, path))
    if not multi_line:
        return numbered_lines(lines)
    records = join_spanning_lines(lines).withColumn("header_no", F.xxhash64("file_uri"))
    return _with_headers(records, materialise(records.filter("record_no = 0")))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of every export, including empty files that a scan would skip."""
    input_files = spark.read.text(export_paths(spark, path)).inputFiles()
    uris = F.from_json(F.lit(json.dumps(input_files)), "array<string>")
    listing = spark.range(1).select(F.explode(uris).alias("uri"))
    return listing.select(file_name(F.col("uri")).alias("file_name"))


def with_origin(text: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file URI and split offset."""
    return text.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Parse and number the non-blank lines from :func:`with_origin`.

    File splits must be stable across scans. Each line gets its ``fields``, its file's ``header``
    names, a ``record_no`` within the file (0 for the header), a ``source_seq`` that orders all
    lines by file name and position, and an ``is_unclosed`` flag for ending inside a quoted field.
    """
    indexed = lines.filter(F.trim("line") != "").withColumns(
        {"place": F.monotonically_increasing_id(), "file_no": F.xxhash64("file_uri")}
    )
    splits = materialise(_split_summaries(indexed))
    seq_cols = {
        n: F.col("place") + F.col(f"{n}_shift") for n in ("record_no", "source_seq")
    }
    numbered = _join_summaries(
        indexed, splits.drop("line"), ["file_no", "split_start"]
    ).withColumns(seq_cols)
    return _with_headers(numbered, splits.filter(F.isnotnull("line")))


def sales_records(
    lines: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Return one row per record, with string sales columns resolved from its file's header."""
    records = with_sales_columns(lines.filter(F.col("record_no") > 0), missing_tokens)
    return records.select("file_name", "record_no", "source_seq", *SALES_COLUMNS)


def with_sales_columns(lines: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """Add the sales columns to numbered lines, using null for a missing column, field or value."""
    return lines.withColumns(
        {
            name: null_if_missing(
                F.get("fields", f"sales_indexes.{name}"), missing_tokens
            )
            for name in SALES_COLUMNS
        }
    )


def _read_text_with_fixed_splits(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text with splits that are stable across scans, even if the executor count changes.

    Spark sizes splits from the config of the session that opened the files, defaulting to the
    current core count. The files are therefore opened in a dedicated session with a pinned config.
    """
    read_session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - read_session.conf.getAll.items():
        # A session reused by getOrCreate may also list static configs that can't be set at runtime.
        with suppress(AnalysisException):
            read_session.conf.set(key, value)
    lines = with_origin(read_session.read.text(paths))
    empty_df = (
        spark.range(0)
        .select(*(F.lit(None).alias(name) for name in lines.columns))
        .limit(0)
    )
    return empty_df.union(lines)


def _split_summaries(indexed: DataFrame) -> DataFrame:
    """Return one row of offsets per file split, with ``line`` set once per distinct header."""
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
    splits = indexed.groupBy("file_no", "split_start").agg(
        F.collect_set("file_uri")[0].alias("file_uri"),
        F.count("*").alias("lines"),
        F.max("place").alias("last_place"),
        F.min_by("line", "place").alias("first_line"),
    )
    file_window = Window.partitionBy("file_no").orderBy("split_start")
    global_window = Window.orderBy(file_name(F.col("file_uri")), *SPLIT)
    header_window = Window.orderBy("header")
    next_id = F.col("last_place") + 1
    offsets = splits.withColumn(
        "source_seq_shift", F.sum("lines").over(global_window) - next_id
    )
    summaries = offsets.withColumns(
        {
            "record_no_shift": F.sum("lines").over(file_window) - next_id,
            "header": F.first("first_line").over(file_window),
        }
    )
    header_no = F.rank().over(header_window)
    return summaries.select(
        "file_no",
        "split_start",
        "source_seq_shift",
        "record_no_shift",
        header_no.alias("header_no"),
        F.when(F.row_number().over(header_window) == header_no, F.col("header")).alias(
            "line"
        ),
    )


def _with_headers(numbered: DataFrame, header_lines: DataFrame) -> DataFrame:
    header = split_fields(strip_byte_order_mark(F.col("line"))).alias("header")
    indexes = (
        (F.array_position("header", n) - 1).cast("int").alias(n) for n in SALES_COLUMNS
    )
    headers = header_lines.select(
        "header_no", header, F.struct(*indexes).alias("sales_indexes")
    )
    return _join_summaries(numbered, headers, ["header_no"]).select(
        file_name(F.col("file_uri")).alias("file_name"),
        "record_no",
        "source_seq",
        "header",
        "sales_indexes",
        split_fields(F.col("line")).alias("fields"),
        has_unclosed_quote(F.col("line")).alias("is_unclosed"),
    )


def _join_summaries(
    lines: DataFrame, summaries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join summaries using a much higher broadcast threshold to avoid shuffling every line."""
    if estimated_bytes(summaries) <= MAX_BROADCAST_BYTES:
        return join_on(lines, F.broadcast(summaries), join_keys)
    return lookup_join(lines, summaries, join_keys)
