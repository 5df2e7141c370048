"""Recover records that cleaning would drop for an invalid date or a missing price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.etl.cleaning import DEFAULT_RULES, CleaningRules, parse_sales
from starmart.functions.dates import KNOWN_DATE_FORMATS, format_year_month, try_date
from starmart.functions.nulls import not_null
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import repartition_if_small
from starmart.sources.scratch import materialise

_PRODUCT_DATE_KEY = ("product_name", "order_date")


def parse_mixed_dates(
    raw: DataFrame, formats: Sequence[str] = KNOWN_DATE_FORMATS
) -> DataFrame:
    """Parse each record's order date with the first of ``formats`` that yields a valid date."""
    raw_date = F.col("order_date")
    format_matches = (
        F.when(try_date(raw_date, [fmt]).isNotNull(), fmt) for fmt in formats
    )
    date = try_date(raw_date, formats)
    parsed = raw.select(
        "source_seq",
        F.coalesce(*format_matches).alias("matched_format"),
        date.alias("order_date"),
    )
    return parsed.withColumn("month", format_year_month("order_date"))


def fill_prices_as_of(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing prices for otherwise valid records with an as-of lookup.

    The price comes from a donor record: the latest record for the same product with a positive
    price, dated on or before the order date. The highest ``source_seq`` breaks ties within a day.
    Donors are pre-aggregated to one per product and day, so the window size depends on the number
    of days rather than on sales volume.
    """
    price = F.col("unit_price")
    source_seq = F.col("source_seq")
    is_eligible = not_null("order_id", "order_date")
    donor_seq = F.when(is_eligible & (price > 0), source_seq)
    unpriced = F.when(is_eligible & price.isNull(), F.struct(source_seq, "order_id"))
    # One pass yields both the unpriced records and, in the null group, each day's latest donor.
    daily_prices = materialise(
        parse_sales(repartition_if_small(raw), rules)
        .groupBy(*_PRODUCT_DATE_KEY, unpriced.alias("unpriced"))
        .agg(
            F.max_by(price, donor_seq).alias("filled_price"),
            F.max(donor_seq).alias("donor_seq"),
        )
    )
    donor = F.struct(
        "filled_price", F.col("order_date").alias("donor_date"), "donor_seq"
    )
    as_of_window = Window.partitionBy("product_name").orderBy("order_date")
    donors = (
        daily_prices.groupBy(*_PRODUCT_DATE_KEY)
        .agg(F.max_by(donor, "donor_seq").alias("donor"))
        .withColumn("donor", F.last("donor", ignorenulls=True).over(as_of_window))
    )
    records = daily_prices.filter(not_null("unpriced")).select(
        *_PRODUCT_DATE_KEY, "unpriced"
    )
    return lookup_join(records, donors, _PRODUCT_DATE_KEY, "left").select(
        "unpriced.*", "donor.*"
    )
