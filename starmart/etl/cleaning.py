"""Clean, cast and deduplicate raw order records, keeping the first valid record per order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import ISO_DATE, try_date
from starmart.functions.nulls import not_null
from starmart.functions.numbers import (
    try_decimal,
    try_truncated_number,
    try_whole_number,
)
from starmart.functions.text import MISSING_TOKENS, null_if_missing, standard_spelling
from starmart.operators.dedup import keep_first, materialise_deduplicated
from starmart.operators.sizing import repartition_if_small
from starmart.schemas import MONEY, PRICE, SALES_COLUMNS

REQUIRED_COLUMNS = ("order_id", "unit_price", "order_date")
TYPED_COLUMNS = (*REQUIRED_COLUMNS, "quantity")
CLEAN_COLUMNS = (*SALES_COLUMNS, "revenue")


@dataclass(frozen=True)
class CleaningRules:
    """Parsing rules and default values for a feed's raw strings.

    ``missing_tokens`` can be narrowed if, for example, ``NA`` is a real region. ``missing_region``
    fills missing regions, and ``default_quantity`` fills missing or unparseable quantities.
    """

    missing_tokens: Sequence[str] = MISSING_TOKENS
    date_formats: Sequence[str] = (ISO_DATE,)
    missing_region: str | None = None
    default_quantity: int = 1

    def parse(self, column: str, text: Column) -> Column:
        """Parse a string from one of the ``TYPED_COLUMNS``, returning null if it is invalid."""
        match column:
            case "order_id":
                return try_whole_number(text)
            case "order_date":
                return try_date(text, self.date_formats)
            case "unit_price":
                return try_decimal(text, PRICE)
            case "quantity":
                return try_truncated_number(text)
        raise ValueError(f"{column!r} is not a typed column")

    @cached_property
    def texts(self) -> dict[str, Column]:
        """String expressions keyed by sales column, with missing values as null."""
        return {
            name: null_if_missing(F.col(name).cast("string"), self.missing_tokens)
            for name in SALES_COLUMNS
        }

    @cached_property
    def values(self) -> dict[str, Column]:
        """Parsing expressions keyed by sales column, with missing or invalid values as null."""

        def convert_if_present(
            name: str, convert: Callable[[Column], Column]
        ) -> Column:
            return F.when(
                self.texts[name].isNotNull(), convert(F.col(name).cast("string"))
            )

        typed_exprs = {
            name: convert_if_present(name, partial(self.parse, name))
            for name in TYPED_COLUMNS
        }
        return (
            self.texts
            | typed_exprs
            | {"region": convert_if_present("region", standard_spelling)}
        )

    @cached_property
    def repaired_values(self) -> dict[str, Column]:
        """Like :attr:`values`, with defaults applied to null regions and quantities."""
        defaults = {"region": self.missing_region, "quantity": self.default_quantity}
        filled_exprs = {
            name: F.coalesce(self.values[name], F.lit(value))
            for name, value in defaults.items()
        }
        return self.values | filled_exprs


DEFAULT_RULES = CleaningRules()


def clean_sales(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, *, reused: bool = False
) -> DataFrame:
    """Return one cleaned, typed row per order, with its revenue and ``source_seq``.

    Set ``reused`` when several jobs read the result. It is then eagerly materialised to scratch
    storage, and orders without duplicates skip the shuffle.
    """
    deduplicated = get_first_valid_records(raw, SALES_COLUMNS, rules, reused=reused)
    return with_revenue(deduplicated).select(*CLEAN_COLUMNS, "source_seq")


def get_first_valid_records(
    raw: DataFrame,
    columns: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
    *,
    reused: bool = False,
) -> DataFrame:
    """Return each order's valid record with the lowest ``source_seq``, projected to ``columns``.

    Invalid records are ignored during deduplication, so they cannot displace a later valid one.
    """
    # Filtering first would trigger predicate pushdown and parse every record twice.
    records = (
        repartition_if_small(raw)
        .withColumns(rules.repaired_values)
        .withColumn("source_seq", F.when(is_valid(), F.col("source_seq")))
        .select(*dict.fromkeys(("order_id", *columns, "source_seq")))
    )
    if reused:
        return materialise_deduplicated(records, "order_id", "source_seq")
    return keep_first(records, "order_id", "source_seq").filter(not_null("source_seq"))


def get_valid_sales(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return all valid records, cleaned and with revenue, keeping duplicates and extra columns."""
    # Drop rows with explode: a filter would be pushed down and parse every record twice.
    explode_if_valid = F.explode(F.when(is_valid(), F.array(F.lit(True))))
    parsed = raw.withColumns(rules.repaired_values)
    return with_revenue(
        parsed.withColumn("_is_valid", explode_if_valid).drop("_is_valid")
    )


def parse_sales(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse the sales columns to their target types, setting missing or invalid values to null."""
    return raw.withColumns(rules.values)


def nullify_missing_values(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cast the sales columns to strings and replace missing values with null."""
    return raw.withColumns(rules.texts)


def is_valid() -> Column:
    """Return a predicate checking that a parsed record has an order id, price and date."""
    return not_null(*REQUIRED_COLUMNS)


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` as unit price times quantity, or null on overflow."""
    return sales.withColumn(
        "revenue", (F.col("unit_price") * F.col("quantity")).try_cast(MONEY)
    )
