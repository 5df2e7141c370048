"""Update a store incrementally, without a full rebuild.

Each job ends in a single atomic commit, so a failure before that leaves the store unchanged.
Jobs are idempotent: a second run finds no changes to apply.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.etl.cleaning import DEFAULT_RULES, CleaningRules, clean_sales
from starmart.etl.star import (
    DIMENSIONS,
    keyed_members,
    get_new_dimension_rows,
    build_order_fact,
)
from starmart.functions.money import sum_or_zero
from starmart.functions.nulls import not_null
from starmart.operators.dedup import keep_first, keep_last
from starmart.operators.joins import join_on, lookup_join, union_all
from starmart.operators.keys import prune_to_batch_keys, filter_new_rows
from starmart.reports import totals
from starmart.schemas import ORDERS, STAGED_ORDERS, conform
from starmart.sources.files import path_of_uri
from starmart.sources.scratch import materialise, scratch_scope
from starmart.sources.store import StarStore
from starmart.sources.table_set import Changes, Snapshot, Table

CONSOLIDATION_LOG = "last_consolidation"
MONTHLY_SUMMARY = "monthly_summary"
UPSERT_LOG = "last_upsert"
UPSERT_QUARANTINE = "quarantined_orders"

_ORDER_VALUES = ORDERS.names[1:]


class SnapshotPair(NamedTuple):
    """Snapshots of a store before and after a job."""

    before: Snapshot
    after: Snapshot

    def flag_new(self, name: str) -> DataFrame:
        """Read a table that the job appended to, flagging the appended rows with ``is_new``."""
        existing = self.before.tables[name]
        parts = {
            False: existing,
            True: self.after.tables[name].without(existing, self.after.spark),
        }
        return union_all(
            table.read(self.after.spark).withColumn("is_new", F.lit(is_new))
            for is_new, table in parts.items()
        )


def merge_dimensions(
    raw: DataFrame, store: StarStore, rules: CleaningRules = DEFAULT_RULES
) -> SnapshotPair:
    """Insert new customers and products from ``raw``, preserving existing surrogate keys."""
    base = store.snapshot()
    with scratch_scope(store.spark):
        members = keyed_members(clean_sales(raw, rules, reused=True), store.star(base))
        return SnapshotPair(
            base, store.save(Changes(append=get_new_dimension_rows(members)), base)
        )


def incremental_load(
    raw: DataFrame, store: StarStore, rules: CleaningRules = DEFAULT_RULES
) -> SnapshotPair:
    """Append new customers, products and orders from ``raw``. Existing orders are not updated."""
    base = store.snapshot()
    existing = store.star(base)
    with scratch_scope(store.spark):
        sales = clean_sales(raw, rules, reused=True)
        members = keyed_members(sales, existing)
        orders = build_order_fact(
            filter_new_rows(sales, existing.orders, "order_id"), **members
        )
        changes = Changes(append={**get_new_dimension_rows(members), "orders": orders})
        return SnapshotPair(base, store.save(changes, base))


def append_new_orders(staged: DataFrame, store: StarStore) -> SnapshotPair:
    """Append the earliest staged version of each new order, skipping rows with a null id."""
    base = store.snapshot()
    deduplicated = keep_first(
        staged.filter(not_null("order_id")), "order_id", "stage_seq"
    )
    new_orders = filter_new_rows(deduplicated, base.read("orders"), "order_id")
    return SnapshotPair(base, store.save(Changes(append={"orders": new_orders}), base))


def upsert_orders(staged: DataFrame, store: StarStore) -> Snapshot:
    """Upsert orders, using the version with the highest ``stage_seq`` for each order id.

    Only files containing a changed order are rewritten. The same commit logs each staged order's
    ``action`` in ``last_upsert``, adds rows with a null id to ``quarantined_orders``, and updates
    the monthly summary unless it is missing or already stale.
    """
    base = store.snapshot()
    staged = conform(staged, STAGED_ORDERS)
    with scratch_scope(store.spark):
        diff = materialise(_compare_with_stored(staged, base.tables["orders"]))
        changed = diff.filter(F.col("action") != "unchanged")
        uris = (
            changed.select("file_uri").filter(not_null("file_uri")).distinct().collect()
        )
        touched_files = Table(ORDERS, tuple(path_of_uri(row.file_uri) for row in uris))
        untouched_files = base.tables["orders"].without(touched_files, store.spark)
        unchanged = join_on(
            touched_files.read(store.spark), changed, ["order_id"], "left_anti"
        )
        outputs = {
            "orders": unchanged.unionByName(changed.select(*ORDERS.names)),
            UPSERT_LOG: diff.select("order_id", "action"),
            UPSERT_QUARANTINE: _build_quarantine_table(base, staged),
        }
        marks = {}
        if _has_current_summary(base):
            outputs[MONTHLY_SUMMARY] = _restated_summary(
                base.read(MONTHLY_SUMMARY), changed
            )
            marks[MONTHLY_SUMMARY] = base.version + 1
        tables = store.write_all(outputs)
        tables["orders"] = untouched_files.plus(tables["orders"])
        snapshot = store.commit(base, tables, marks)
    store.reclaim()
    return snapshot


def restate_months(staged: DataFrame, store: StarStore) -> DataFrame:
    """Upsert ``staged`` and return the monthly summary totals before and after the upsert.

    The summary is fully recomputed only if it is missing or another job has committed since it was
    written. Otherwise it is updated incrementally, by subtracting the old versions of the changed
    orders and adding the new ones.
    """
    base = store.snapshot()
    if not _has_current_summary(base):
        changes = Changes(
            replace={MONTHLY_SUMMARY: totals.by_month(base.read("orders"))}
        )
        base = store.save(changes, base, marks={MONTHLY_SUMMARY: base.version + 1})
    summaries = {"before": materialise(base.read(MONTHLY_SUMMARY))}
    summaries["after"] = materialise(upsert_orders(staged, store).read(MONTHLY_SUMMARY))

    combined = union_all(
        df.withColumn("state", F.lit(state)) for state, df in summaries.items()
    )
    agg_exprs = []
    for state in summaries:
        is_state = F.col("state") == state
        agg_exprs += [
            F.sum(F.when(is_state, F.col("orders")).otherwise(0)).alias(
                f"orders_{state}"
            ),
            sum_or_zero(F.when(is_state, F.col("revenue"))).alias(f"revenue_{state}"),
        ]
    has_changed = F.expr(
        "orders_before != orders_after OR revenue_before != revenue_after"
    )
    return combined.groupBy("month").agg(*agg_exprs).withColumn("changed", has_changed)


def consolidate_dimensions(store: StarStore) -> Snapshot:
    """Deduplicate dimensions by attributes, keeping the smallest key and remapping orders to it.

    Null and orphaned foreign keys are left unchanged. The same commit logs the ``table_name``,
    ``old_id`` and ``surrogate_id`` of every removed duplicate in ``last_consolidation``.
    """
    base = store.snapshot()
    with scratch_scope(store.spark):
        dfs, logs, orders = {}, [], base.read("orders")
        for name, dimension in DIMENSIONS.items():
            key, members = dimension.key, base.read(name)
            dfs[name] = materialise(
                dimension.without_repeats(members).select(*members.columns)
            )
            canonical = dfs[name].withColumnRenamed(key, "surrogate_id")
            joined = lookup_join(
                members, canonical, dimension.attributes, nulls_match=True
            )
            id_map = materialise(
                joined.filter(f"{key} != surrogate_id").select(key, "surrogate_id")
            )
            logs.append(
                id_map.toDF("old_id", "surrogate_id").withColumn(
                    "table_name", F.lit(name)
                )
            )
            if not id_map.isEmpty():
                mapped_orders = lookup_join(orders, id_map, [key], "left")
                orders = mapped_orders.withColumn(key, F.coalesce("surrogate_id", key))
                dfs["orders"] = orders = orders.drop("surrogate_id")
        snapshot = store.save(
            Changes(replace={**dfs, CONSOLIDATION_LOG: union_all(logs)}), base
        )
    store.reclaim()
    return snapshot


def _compare_with_stored(staged: DataFrame, orders: Table) -> DataFrame:
    """Return each staged order's latest version with its ``stored`` values, file URI and action."""
    latest = keep_last(staged.filter(not_null("order_id")), "order_id", "stage_seq")
    file_uri = (
        F.col("_metadata.file_path") if orders.paths else F.lit(None).cast("string")
    )
    stored = orders.read(staged.sparkSession).select(
        "order_id", F.struct(*_ORDER_VALUES).alias("stored"), file_uri.alias("file_uri")
    )
    action = (
        F.when(F.col("file_uri").isNull(), "inserted")
        .when(F.struct(*_ORDER_VALUES).eqNullSafe(F.col("stored")), "unchanged")
        .otherwise("updated")
    )
    matches = prune_to_batch_keys(stored, staged, "order_id")
    return join_on(latest, matches, ["order_id"], "left").withColumn("action", action)


def _build_quarantine_table(base: Snapshot, staged: DataFrame) -> DataFrame:
    quarantined = staged.filter(F.col("order_id").isNull())
    if UPSERT_QUARANTINE in base.tables:
        quarantined = quarantined.unionByName(base.read(UPSERT_QUARANTINE))
    return quarantined.distinct()


def _has_current_summary(snapshot: Snapshot) -> bool:
    return snapshot.marks.get(MONTHLY_SUMMARY) == snapshot.version


def _restated_summary(summary: DataFrame, changed: DataFrame) -> DataFrame:
    old_totals = totals.by_month(
        changed.filter(F.col("action") == "updated").select("stored.*")
    )
    reversals = old_totals.withColumns(
        {name: -F.col(name) for name in ("orders", "revenue")}
    )
    return (
        union_all([summary, reversals, totals.by_month(changed)])
        .groupBy("month")
        .agg(*totals.sums("orders", "revenue"))
        .filter(F.col("orders") > 0)
    )
