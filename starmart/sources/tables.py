"""Read a directory of plain Parquet tables, each at ``NAME.parquet``, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.schemas import Star
from starmart.sources.scratch import scratch_folder
from starmart.sources.store import StarStore

# Base file names of the three star schema tables.
STAR_FILES = {
    "customers": "dim_customers",
    "products": "dim_products",
    "orders": "fact_orders",
}


@dataclass(frozen=True)
class Tables:
    """Lazy reader for the tables in ``folder``. Only the tables accessed need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, matching its columns to ``schema`` by name."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def scratch_store(self, *names: str) -> StarStore:
        """Create a temporary store seeded with the named star tables, by default all three."""
        store = StarStore(self.spark, scratch_folder(self.spark))
        store.adopt({name: self.path(STAR_FILES[name]) for name in names or STAR_FILES})
        return store

    @property
    def raw_sales(self) -> DataFrame:
        """Raw order records, split into fields but not parsed."""
        return self.read("raw_sales", schemas.RAW_SALES)

    @property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self.read(STAR_FILES["customers"], schemas.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.read(STAR_FILES["products"], schemas.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        """The order fact table."""
        return self.read(STAR_FILES["orders"], schemas.ORDERS)

    @property
    def star(self) -> Star:
        """The fact table and both dimensions."""
        return Star(self.customers, self.products, self.orders)

    @property
    def staged_orders(self) -> DataFrame:
        """Staged order inserts and updates; a higher ``stage_seq`` is newer."""
        return self.read("staged_orders", schemas.STAGED_ORDERS)

    @property
    def staged(self) -> Star:
        """The full staged batch, not yet validated or loaded."""
        return Star(
            self.read("staged_customers", schemas.CUSTOMERS),
            self.read("staged_products", schemas.PRODUCTS),
            self.staged_orders,
        )
