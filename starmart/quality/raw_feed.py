"""Profile a raw feed and measure the impact of cleaning it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.etl.cleaning import (
    DEFAULT_RULES,
    TYPED_COLUMNS,
    CleaningRules,
    clean_sales,
    get_first_valid_records,
    nullify_missing_values,
    get_valid_sales,
    with_revenue,
)
from starmart.functions.dates import month_index, format_month_index
from starmart.functions.money import cast_to_doubles
from starmart.functions.numbers import try_whole_number
from starmart.operators import bloom
from starmart.operators.joins import join_on, lookup_join
from starmart.reports import totals
from starmart.schemas import SALES_COLUMNS
from starmart.sources.scratch import materialise, scratch_scope
from starmart.sources.table_set import Snapshot, TableSet

# Required columns in order of precedence, mapped to their labels in rejection reasons.
_REASON_NAMES = {"order_id": "id", "unit_price": "price", "order_date": "date"}
_ORDER_CONTENT = tuple(name for name in SALES_COLUMNS if name != "order_id")


def quarantine(
    raw: DataFrame, output: TableSet, rules: CleaningRules = DEFAULT_RULES
) -> Snapshot:
    """Write each raw record to exactly one of the ``clean`` and ``quarantine`` tables."""
    base_snapshot = output.snapshot()
    with scratch_scope(output.spark):
        clean = output.write("clean", clean_sales(raw, rules, reused=True))
        rejects = output.write(
            "quarantine", rejected_records(raw, clean.read(output.spark), rules)
        )
    return output.commit(base_snapshot, {"clean": clean, "quarantine": rejects})


def rejected_records(
    raw: DataFrame, clean: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw records missing from ``clean``, unchanged, each with a rejection ``reason``.

    For a ``duplicate``, ``kept_seq`` identifies the record retained by deduplication. The anti join
    uses only sequence numbers, to avoid shuffling the retained records.
    """
    valid_id = F.when(F.col("reason").isNull(), rules.values["order_id"])
    seq_dfs = (df.select("source_seq") for df in (raw, clean))
    rejected_seqs = materialise(
        join_on(*seq_dfs, ["source_seq"], "left_anti").distinct()
    )
    candidates = bloom.split_by_membership(
        raw, F.col("source_seq"), rejected_seqs
    ).possible
    rejects = materialise(
        join_on(
            candidates, rejected_seqs, ["source_seq"], "left_semi", nulls_match=True
        )
        .withColumn("reason", invalid_reason(rules))
        .withColumn("valid_id", valid_id)
    )
    retained_seqs = clean.select("order_id", "source_seq").toDF("valid_id", "kept_seq")
    with_reasons = lookup_join(rejects, retained_seqs, ["valid_id"], "left").fillna(
        {"reason": "duplicate"}
    )
    return with_reasons.drop("valid_id")


def invalid_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return a raw record's rejection reason, e.g. ``missing_id`` or ``bad_date``; null if valid."""
    return F.coalesce(
        *(
            F.when(F.isnull(rules.texts[column]), f"missing_{label}").when(
                F.isnull(rules.values[column]), f"bad_{label}"
            )
            for column, label in _REASON_NAMES.items()
        )
    )


def duplicate_conflicts(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the version count and conflicting columns for each order with multiple valid records.

    A single version means the records are exact duplicates. With more than one, keeping only the
    first record loses information.
    """
    valid = materialise(
        get_valid_sales(raw, rules).select("source_seq", *SALES_COLUMNS)
    )
    duplicate_ids = materialise(
        valid.groupBy("order_id").count().filter("count > 1").drop("count")
    )
    duplicates = lookup_join(valid, duplicate_ids, ["order_id"], "left_semi")
    versions = duplicates.groupBy(*SALES_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("source_seq").alias("first_seq"),
        F.max("source_seq").alias("last_seq"),
    )
    differing_columns = (
        F.when(_has_multiple_values(name), name) for name in _ORDER_CONTENT
    )
    return (
        with_revenue(versions)
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing"),
            F.min_by("revenue", "first_seq").alias("first_revenue"),
            F.max_by("revenue", "last_seq").alias("last_revenue"),
        )
    )


def column_profile(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Profile each sales column: missing, invalid and distinct counts, and the most frequent value.

    Rows are pre-aggregated by value, so each distinct string is validated only once.
    """
    cells = nullify_missing_values(raw, rules).unpivot(
        [], SALES_COLUMNS, "column_name", "value"
    )
    value_counts = cells.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    zero_counts = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(SALES_COLUMNS))).alias("column_name"),
        F.lit(0).alias("rows"),
    )
    value, row_count = F.col("value"), F.col("rows")
    is_invalid = F.coalesce(
        *(
            F.when(F.col("column_name") == n, rules.parse(n, value).isNull())
            for n in TYPED_COLUMNS
        )
    )
    most_frequent = F.min(
        F.when(
            value.isNotNull(), F.struct((-row_count).alias("rank"), value, row_count)
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("missing_rows"),
            count_rows_where(value.isNotNull()).alias("present_rows"),
            count_rows_where(value.isNotNull() & is_invalid).alias("invalid_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["rows"].alias("top_rows"),
        )
    )


def region_spellings(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Map each raw region spelling to its normalised region, with row counts for both."""
    spelling_counts = materialise(
        raw.groupBy("region")
        .count()
        .select("region", rules.repaired_values["region"], "count")
        .toDF("raw_region", "region", "raw_rows")
    )
    region_counts = spelling_counts.groupBy("region").agg(
        F.sum("raw_rows").alias("region_rows")
    )
    return lookup_join(spelling_counts, region_counts, ["region"], nulls_match=True)


def repair_impact(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the number of clean orders affected by each ``repair`` type and their revenue share.

    This shows how much reported revenue depends on imputed or corrected values. An order can count
    under several repairs; orders with no repairs count under ``none``.
    """
    raw_values = rules.texts
    parsed_values = rules.values
    repairs = F.array(
        F.when(
            raw_values["order_id"] != parsed_values["order_id"].cast("string"),
            "id_reformatted",
        ),
        F.when(raw_values["region"] != parsed_values["region"], "region_respelled"),
        F.when(F.isnull(raw_values["quantity"]), "quantity_missing")
        .when(F.isnull(parsed_values["quantity"]), "quantity_invalid")
        .when(F.isnull(try_whole_number(raw_values["quantity"])), "quantity_truncated"),
    )
    records = raw.withColumn("repairs", F.concat_ws(" ", repairs))
    orders = get_first_valid_records(
        records, ("unit_price", "quantity", "repairs"), rules
    )
    repair_names = F.split(
        F.coalesce(F.nullif("repairs", F.lit("")), F.lit("none")), " "
    )
    return (
        with_revenue(orders)
        .groupBy("repairs")
        .agg(*totals.orders_and_revenue())
        .withColumn("whole", F.sum("revenue").over(Window.partitionBy()))
        .withColumn("repair", F.explode(repair_names))
        .groupBy("repair", "whole")
        .agg(*totals.sums("orders", "revenue"))
        .withColumns(cast_to_doubles("revenue", "whole"))
        .withColumn("revenue_share", F.try_divide("revenue", "whole"))
        .drop("whole")
    )


def arrival_completeness(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return orders, revenue and cumulative order share by order month and arrival delay in months.

    This shows how long to wait for late-arriving data before treating a month as final. Orders
    received before their order month count as on time.
    """
    columns = ("order_date", "unit_price", "quantity", "received_at")
    month = month_index("order_date")
    delay = F.greatest(month_index("received_at") - month, F.lit(0)).cast("long")
    month_window = Window.partitionBy("month")
    cumulative_orders = F.sum("orders").over(month_window.orderBy("months_late"))
    return (
        with_revenue(get_first_valid_records(raw, columns, rules))
        .groupBy(month.alias("month"), delay.alias("months_late"))
        .agg(*totals.orders_and_revenue())
        .withColumn(
            "completeness", cumulative_orders / F.sum("orders").over(month_window)
        )
        .withColumn("month", format_month_index(F.col("month")))
        .withColumns(cast_to_doubles("revenue"))
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a column has multiple distinct values in a group, counting null as a value."""
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    return is_partly_null | (F.min(column) != F.max(column))
