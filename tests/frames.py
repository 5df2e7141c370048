"""Helpers for building small DataFrames from literal rows."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, StructType

from starmart.schemas import CUSTOMERS, ORDERS, PRODUCTS, Star


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame, accepting plain numbers for decimals and ISO strings for dates."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_star(spark: SparkSession, customers=(), products=(), orders=()) -> Star:
    """Build a star schema from customer, product and order rows."""
    return Star(
        make_df(spark, customers, CUSTOMERS),
        make_df(spark, products, PRODUCTS),
        make_df(spark, orders, ORDERS),
    )


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table using the types of a Spark schema."""
    records = [
        {
            field.name: _coerce_value(value, field.dataType)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def plain_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, formatting dates as ISO strings."""
    return [
        tuple(value.isoformat() if type(value) is date else value for value in row)
        for row in df.collect()
    ]


def _coerce_value(value, data_type: DataType):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value
