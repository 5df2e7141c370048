"""Read and write raw records as CSV without altering them, including line breaks in quoted fields.

Multi-line CSV files are not splittable, so the writer caps the records per file and reads are
parallelised across files instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import MISSING_TOKENS, null_if_missing
from starmart.schemas import RAW_RECORDS, SALES_COLUMNS

RECORDS_PER_FILE = 1_000_000

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_records(
    raw_df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``source_seq`` and the sales columns to ``folder``, which must not already exist."""
    writer = raw_df.select(*RAW_RECORDS.names).write
    writer.options(**DIALECT, maxRecordsPerFile=records_per_file).csv(folder)


def read_records(
    spark: SparkSession, folder: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read the output of :func:`write_records`. Fail on a header mismatch or malformed record."""
    reader = spark.read.options(
        **DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    records = reader.schema(RAW_RECORDS).csv(folder)
    return records.withColumns(
        {name: null_if_missing(F.col(name), missing_tokens) for name in SALES_COLUMNS}
    )
