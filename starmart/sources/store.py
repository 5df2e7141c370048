"""Star schema storage for customers, products and orders, with primary keys enforced on load."""

from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import validate_keys
from starmart.schemas import PRIMARY_KEYS, STAR_SCHEMAS, Star, conform
from starmart.session import run_in_parallel
from starmart.sources import files
from starmart.sources.table_set import Snapshot, Table, TableSet

_READ_ERRORS = (LookupError, TypeError, ValueError, PySparkException, Py4JJavaError)


class KeyAudit(NamedTuple):
    """Counts of a table's incoming rows and of those that violate its primary key."""

    offered_rows: int
    bad_rows: int


class LoadRefusedError(ValueError):
    """Raised when a load would violate a primary key. Nothing is committed."""

    def __init__(self, audits: Mapping[str, KeyAudit]):
        counts = ", ".join(
            f"{audit.bad_rows} in {name}" for name, audit in audits.items()
        )
        super().__init__(
            f"Rows with a null, repeated or already stored primary key: {counts}"
        )
        self.audits = audits


class StarStore(TableSet):
    """A :class:`TableSet` that holds the star schema tables."""

    def star(self, snapshot: Snapshot | None = None) -> Star:
        """Read all three tables from one snapshot, defaulting to the latest."""
        snapshot = snapshot or self.snapshot()
        return Star(*(snapshot.read(name) for name in Star._fields))

    def write(self, name: str, df: DataFrame) -> Table:
        """Write a table, sorting orders by ID so that an upsert touches only a few files."""
        return super().write(name, df.orderBy("order_id") if name == "orders" else df)

    def is_ready(self) -> bool:
        """Return whether an order can be read. This read-only check is false on read errors."""
        try:
            return not self.read("orders").isEmpty()
        except _READ_ERRORS:
            return False

    def order_rows(self) -> int | None:
        """Return the number of stored orders, or ``None`` if the table is missing or unreadable."""
        try:
            return self.read("orders").count()
        except _READ_ERRORS:
            return None

    def create_schema(self) -> Snapshot:
        """Create or replace all three tables as empty tables with their declared schemas."""
        empty_tables = {name: Table(schema) for name, schema in STAR_SCHEMAS.items()}
        return self.commit(self._state_to_replace(), empty_tables)

    def adopt(self, paths: Mapping[str, str]) -> Snapshot:
        """Register existing Parquet paths, keyed by table name, without copying or validation.

        The store never modifies these files. Omitted tables start empty. Orders in partition
        directories must be compacted before they can be upserted.
        """
        tables = {
            name: Table(
                schema,
                (files.qualify(self.spark, paths[name]),) if name in paths else (),
            )
            for name, schema in STAR_SCHEMAS.items()
        }
        return self.commit(self.snapshot(), tables)

    def load(self, batch: Star) -> dict[str, KeyAudit]:
        """Atomically append to all three tables by column name, or raise on a key violation.

        Keys are audited in the staged files, which avoids evaluating the batch twice and validates
        exactly what would be committed. Foreign keys are not enforced.
        """
        base = self.snapshot()
        existing = {
            n: base.tables.get(n, Table(schema)) for n, schema in STAR_SCHEMAS.items()
        }
        staged = self.write_all(
            {
                name: conform(df, STAR_SCHEMAS[name])
                for name, df in batch.by_name().items()
            }
        )

        def audit_table(name: str) -> KeyAudit:
            return self._audit(staged[name], existing[name], PRIMARY_KEYS[name])

        audits = dict(zip(staged, run_in_parallel(self.spark, audit_table, staged)))
        if any(bad_rows for _, bad_rows in audits.values()):
            self.discard_drafts()
            raise LoadRefusedError(audits)
        self.commit(
            base, {name: existing[name].plus(table) for name, table in staged.items()}
        )
        return audits

    def replace(self, star: Star) -> dict[str, KeyAudit]:
        """Truncate the store, then load ``star``.

        The store is not ready until the load completes, so an interrupted job can be detected and
        rerun. A primary key violation rolls back to the previous tables; a successful load reclaims
        their space.
        """
        previous_snapshot = self._state_to_replace()
        empty_snapshot = self.create_schema()
        try:
            audits = self.load(star)
        except LoadRefusedError:
            self.commit(empty_snapshot, previous_snapshot.tables)
            raise
        self.reclaim()
        return audits

    def _state_to_replace(self) -> Snapshot:
        """Return the latest snapshot, treating a corrupt manifest as having no tables."""
        try:
            return self.snapshot()
        except _READ_ERRORS:
            return Snapshot(self.spark, self.newest_version())

    def _audit(self, staged: Table, existing: Table, key: str) -> KeyAudit:
        key_checks = validate_keys(
            staged.read(self.spark), existing.read(self.spark), key
        )
        bad_rows = F.when(F.col("problem").isNotNull(), F.col("staged_rows"))
        counts = key_checks.agg(F.sum("staged_rows"), F.sum(bad_rows)).first()
        return KeyAudit(*(count or 0 for count in counts))
