"""Publish reports and exports. Each run overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.etl.cleaning import CLEAN_COLUMNS
from starmart.etl.star import customer_key_map, flatten
from starmart.functions.dates import format_year_month
from starmart.operators.joins import union_all
from starmart.reports.headline import DEFAULT_LIMIT, all_reports
from starmart.schemas import Star
from starmart.sources.published import replace_folders
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import StarStore
from starmart.sources.table_set import Changes, Snapshot, TableSet

FLAT_ORDERS = "flat_orders"
KEY_MAP = "customer_key_map"
UNKNOWN_MONTH = "unknown"


def publish_reports(
    spark: SparkSession,
    store_folder: str,
    output_folder: str,
    limit: int = DEFAULT_LIMIT,
) -> dict[str, DataFrame]:
    """Write all seven reports from one store snapshot to separate folders and read them back."""
    with scratch_scope(spark):
        reports = all_reports(StarStore(spark, store_folder).star(), limit)
        return replace_folders(spark, output_folder, reports)


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot and union published reports for a dashboard: one row per report row and measure."""
    return union_all(_long_form(name, report) for name, report in reports.items())


def export_flat_orders(star: Star, output_folder: str) -> DataFrame:
    """Export the star schema as a denormalised ``flat_orders`` table, partitioned by ``month``."""
    month = F.coalesce(format_year_month("order_date"), F.lit(UNKNOWN_MONTH))
    flat_orders = flatten(star).select(*CLEAN_COLUMNS, month.alias("month"))
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    outputs = {FLAT_ORDERS: flat_orders.hint("rebalance", "month")}
    return replace_folders(flat_orders.sparkSession, output_folder, outputs, ["month"])[
        FLAT_ORDERS
    ]


def publish_key_map(
    old_dim: DataFrame, new_dim: DataFrame, output: TableSet
) -> Snapshot:
    """Write ``customer_key_map`` so downstream systems can remap keys after a full refresh."""
    return output.save(Changes(replace={KEY_MAP: customer_key_map(old_dim, new_dim)}))


def _long_form(report_name: str, report: DataFrame) -> DataFrame:
    string_cols = [
        F.col(column) for column, dtype in report.dtypes if dtype == "string"
    ]
    measures = [column for column, dtype in report.dtypes if dtype != "string"]
    label, sublabel, *_ = *string_cols, F.lit(None), F.lit(None)
    df = _with_position(report).select(
        F.lit(report_name).alias("report"),
        "position",
        label.cast("string").alias("label"),
        sublabel.cast("string").alias("sublabel"),
        *(F.col(measure).cast("double") for measure in measures),
    )
    return df.unpivot(
        ["report", "position", "label", "sublabel"], measures, "measure", "value"
    )


def _with_position(report: DataFrame) -> DataFrame:
    """Add a 1-based ``position``, relying on a sorted write numbering its part files in order."""
    position = (F.col("_metadata.row_index") + 1).alias("position")
    df = report.select("*", "_metadata.file_name", position)
    if len(report.inputFiles()) == 1:
        return df
    # Part numbers can exceed five digits, so sort by file name length first.
    file_window = Window.orderBy(F.length("file_name"), "file_name")
    row_offset = (F.sum("count").over(file_window) - F.col("count")).alias("earlier")
    file_offsets = df.groupBy("file_name").count().select("file_name", row_offset)
    return df.join(file_offsets, "file_name").withColumn(
        "position", F.expr("position + earlier")
    )
