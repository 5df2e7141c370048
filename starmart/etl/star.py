"""Split clean sales into customer and product dimensions and an order fact table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.etl.cleaning import (
    CLEAN_COLUMNS,
    DEFAULT_RULES,
    CleaningRules,
    get_first_valid_records,
)
from starmart.functions.nulls import not_null
from starmart.operators.joins import join_on, lookup_join
from starmart.operators.ordered import number_rows
from starmart.operators.sizing import estimated_bytes, fits_broadcast
from starmart.schemas import ORDERS, Star
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialise


@dataclass(frozen=True)
class Dimension:
    """A dimension's surrogate ``key`` and natural key ``attributes``. Matching is null-safe."""

    key: str
    attributes: tuple[str, ...]

    def from_raw(
        self, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
    ) -> DataFrame:
        """Build this dimension without reading or shuffling the other dimension's columns."""
        return self.from_sales(get_first_valid_records(raw, self.attributes, rules))

    def from_sales(self, sales: DataFrame) -> DataFrame:
        """Build the dimension from clean ``sales``, assigning keys from 1 in first-seen order."""
        return self._numbered(self._first_appearances(sales), start=1)

    def keyed_members(self, sales: DataFrame, existing_dim: DataFrame) -> DataFrame:
        """Return the dimension members in ``sales`` with surrogate keys and an ``is_new`` flag.

        Members of ``existing_dim`` keep their keys, and new members get the next available ones.
        The existing dimension is filtered with a semi join as it is read, which avoids shuffling
        it for a small batch.
        """
        members = materialise(self._first_appearances(sales))
        matched = lookup_join(
            existing_dim, members, self.attributes, "left_semi", nulls_match=True
        )
        joined = materialise(
            join_on(
                members,
                self.without_repeats(matched),
                self.attributes,
                "left",
                nulls_match=True,
            )
        )
        max_key = existing_dim.agg(F.max(self.key)).first()[0] or 0
        new = self._numbered(
            joined.filter(F.isnull(self.key)).drop(self.key), max_key + 1
        )
        existing = joined.filter(not_null(self.key)).select(*new.columns)
        return materialise(existing.unionByName(new)).withColumn(
            "is_new", F.col(self.key) > max_key
        )

    def without_repeats(self, members: DataFrame) -> DataFrame:
        """Deduplicate members by natural key, keeping the smallest surrogate key."""
        return members.groupBy(*self.attributes).agg(F.min(self.key).alias(self.key))

    def add_key(self, sales: DataFrame, members: DataFrame) -> DataFrame:
        """Add the surrogate key to each sale. Every sale must match exactly one row of ``members``.

        If the join needs a shuffle, a hash of the attributes is used as the join key, provided
        that there are no hash collisions among the members.
        """
        members = members.select(self.key, *self.attributes)
        dtypes_match = sales.select(*self.attributes).dtypes == members.dtypes[1:]
        if dtypes_match and not fits_broadcast(members):
            digests = self.with_digest(members).select(self.key, self._digest_name)
            if digests.groupBy(self._digest_name).count().filter("count > 1").isEmpty():
                joined = lookup_join(
                    self.with_digest(sales), digests, [self._digest_name]
                )
                return joined.drop(self._digest_name)
        return lookup_join(sales, members, self.attributes, nulls_match=True)

    def with_digest(self, df: DataFrame) -> DataFrame:
        """Add a 64-bit hash of the attributes, unless ``df`` already has that column."""
        if self._digest_name in df.columns:
            return df
        return df.withColumn(self._digest_name, self._digest())

    @property
    def _digest_name(self) -> str:
        return f"_{self.key}_digest"

    def _digest(self) -> Column:
        # xxhash64 skips nulls, so include a null flag for each attribute.
        return F.xxhash64(*self.attributes, *map(F.isnull, self.attributes))

    def _first_appearances(self, sales: DataFrame) -> DataFrame:
        return sales.groupBy(*self.attributes).agg(
            F.min("source_seq").alias("first_seq")
        )

    def _numbered(self, members: DataFrame, start: int) -> DataFrame:
        numbered = number_rows(members, ["first_seq"], self.key, start)
        return numbered.select(self.key, *self.attributes)


CUSTOMER = Dimension("customer_id", ("customer_name", "region"))
PRODUCT = Dimension("product_id", ("product_name", "category", "unit_price"))
DIMENSIONS = {"customers": CUSTOMER, "products": PRODUCT}


def normalise(sales: DataFrame, *, is_materialised: bool = False) -> Star:
    """Build all three star schema tables, evaluating the clean ``sales`` only once.

    The input is first materialised to scratch storage, unless ``is_materialised`` is true.
    """
    if not is_materialised:
        sales = materialise(sales)
    customers, products = run_in_parallel(
        sales.sparkSession,
        lambda dimension: dimension.from_sales(sales),
        (CUSTOMER, PRODUCT),
    )
    return Star(customers, products, build_order_fact(sales, customers, products))


def keyed_members(sales: DataFrame, existing_star: Star) -> dict[str, DataFrame]:
    """Run :meth:`Dimension.keyed_members` for both dimensions and return results by table name."""
    members = run_in_parallel(
        sales.sparkSession,
        lambda name: DIMENSIONS[name].keyed_members(
            sales, existing_star.by_name()[name]
        ),
        DIMENSIONS,
    )
    return dict(zip(DIMENSIONS, members))


def get_new_dimension_rows(members: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Filter the output of :func:`keyed_members` to the rows to append to each dimension."""
    return {name: df.filter("is_new").drop("is_new") for name, df in members.items()}


def build_order_fact(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Swap the attributes of each sale for their surrogate keys."""
    # Hash the customer attributes up front so they can be pruned before the product join.
    sales = CUSTOMER.with_digest(sales)
    return CUSTOMER.add_key(PRODUCT.add_key(sales, products), customers).select(
        *ORDERS.names
    )


def flatten(star: Star) -> DataFrame:
    """Denormalise orders by joining both dimensions. Orphaned foreign keys get null attributes."""
    orders = star.orders
    dimensions = {"customer_id": star.customers, "product_id": star.products}
    # The larger dimension may need a shuffle, so join it first, while the order rows are narrow.
    for key in sorted(dimensions, key=lambda key: -estimated_bytes(dimensions[key])):
        orders = lookup_join(orders, dimensions[key], [key], "left")
    return orders.select(*CLEAN_COLUMNS, *dimensions)


def customer_key_map(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Map old customer ids to new ones, since a full refresh reassigns surrogate keys.

    ``status`` is ``kept``, ``removed`` or ``added``. Only ``old_dim`` may contain duplicate
    natural keys.
    """
    attributes = CUSTOMER.attributes
    old_dim = old_dim.withColumnRenamed("customer_id", "old_customer_id")
    new_dim = new_dim.withColumnRenamed("customer_id", "new_customer_id")
    old_to_new = lookup_join(old_dim, new_dim, attributes, "left", nulls_match=True)
    old_natural_keys = old_dim.select(*attributes).distinct()
    added = join_on(
        new_dim, old_natural_keys, attributes, "left_anti", nulls_match=True
    )
    status = (
        F.when(F.col("old_customer_id").isNull(), "added")
        .when(F.col("new_customer_id").isNull(), "removed")
        .otherwise("kept")
    )
    return old_to_new.unionByName(added, allowMissingColumns=True).select(
        "old_customer_id", "new_customer_id", *attributes, status.alias("status")
    )
