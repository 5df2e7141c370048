"""Schemas for the raw feed, the star schema tables and staged batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Amounts stay decimal until the final report output, so totals do not depend on partitioning.
PRICE = DecimalType(18, 4)
MONEY = DecimalType(28, 4)
MONEY_TOTAL = DecimalType(38, 4)

# The columns of a sales export, in their usual order.
SALES_COLUMNS = (
    "order_id",
    "order_date",
    "customer_name",
    "region",
    "product_name",
    "category",
    "unit_price",
    "quantity",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALES_STRING_TYPES = dict.fromkeys(SALES_COLUMNS, StringType())

RAW_RECORDS = _schema(source_seq=LongType(), **_SALES_STRING_TYPES)
RAW_SALES = _schema(
    source_seq=LongType(), received_at=TimestampNTZType(), **_SALES_STRING_TYPES
)
CLEAN_SALES = _schema(
    order_id=LongType(),
    order_date=DateType(),
    customer_name=StringType(),
    region=StringType(),
    product_name=StringType(),
    category=StringType(),
    unit_price=PRICE,
    quantity=LongType(),
    revenue=MONEY,
    source_seq=LongType(),
)

CUSTOMERS = _schema(
    customer_id=LongType(), customer_name=StringType(), region=StringType()
)
PRODUCTS = _schema(
    product_id=LongType(),
    product_name=StringType(),
    category=StringType(),
    unit_price=PRICE,
)
ORDERS = _schema(
    order_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    quantity=LongType(),
    revenue=MONEY,
    order_date=DateType(),
)
STAGED_ORDERS = StructType([StructField("stage_seq", LongType()), *ORDERS.fields])

STAR_SCHEMAS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS}
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
}


class Star(NamedTuple):
    """A star schema: two dimension tables and the orders fact table that references them."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by their table names in the store."""
        return self._asdict()


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema`` by column name. Fail on missing or incompatible columns."""
    return df.select(*schema.names).to(schema)
