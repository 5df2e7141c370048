"""Sessionise each customer's records into visits, with no limit on late or out-of-order data.

``session_window`` needs a watermark to emit and would hold all order ids of a visit in one state
row, while the walk-in customer's visit may never close. State is kept in two append-only tables
instead: ``sightings`` holds aggregated order events, and ``visit_log`` is a changelog in which an
extended or merged visit is retracted and reinserted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.etl.cleaning import DEFAULT_RULES, CleaningRules, get_valid_sales
from starmart.functions.nulls import not_null
from starmart.operators import bloom
from starmart.operators.dedup import split_by_duplicate_key
from starmart.operators.joins import join_on, lookup_join
from starmart.operators.keys import prune_to_batch_keys, intersect_keys
from starmart.operators.sizing import fits_broadcast
from starmart.sources.scratch import materialise
from starmart.sources.table_set import Changes, Snapshot, TableSet
from starmart.streaming import runner

_CUSTOMER = ("customer_name", "region")
_VISIT = (*_CUSTOMER, "visit_no")
_VISIT_LOG = (
    "customer_name string, region string, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "records bigint, orders bigint, first_slot bigint, last_slot bigint, sign int"
)


def start_customer_visits(
    feed: DataFrame,
    output: TableSet,
    rules: CleaningRules = DEFAULT_RULES,
    pause: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Start sessionising a raw feed. An inactivity gap longer than ``pause`` ends a visit.

    Each micro-batch is merged with the summaries of the affected visits. Only the stored events
    for its own order ids are re-aggregated, so its cost does not grow with an open visit.
    """
    gap_seconds = int(pause.total_seconds())

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Changes:
        new = _materialise_batch_events(batch, gap_seconds)
        lower_bounds = new.select(*_CUSTOMER, (F.col("slot") - 1).alias("since"))
        recent_visits = _active_visits(
            _rows_since(snapshot.read("visit_log"), "last_slot", lower_bounds)
        )
        segments = materialise(
            _sessionise(recent_visits, new, gap_seconds), compression="zstd"
        )
        inserts = _visits(
            segments,
            new,
            _find_already_counted(snapshot.read("sightings"), segments, new),
        )
        retractions = segments.filter("is_stored").select(*inserts.columns)
        changelog = inserts.withColumn("sign", F.lit(1)).union(
            retractions.withColumn("sign", F.lit(-1))
        )
        return Changes(append={"sightings": new, "visit_log": changelog})

    sales = get_valid_sales(feed, rules).filter(not_null("customer_name"))
    records = sales.select(*_CUSTOMER, "order_id", "received_at")
    schemas = {
        "sightings": _aggregate_events(records, gap_seconds).schema,
        "visit_log": StructType.fromDDL(_VISIT_LOG),
    }
    return runner.start(
        "customer_visits", records, output, schemas, process_batch, interval=interval
    )


def current_visits(visit_log: DataFrame) -> DataFrame:
    """Return the visits in ``visit_log`` that have not been retracted."""
    return _active_visits(visit_log).drop("first_slot", "last_slot")


def _active_visits(visit_log: DataFrame) -> DataFrame:
    visit_cols = [name for name in visit_log.columns if name != "sign"]
    return (
        visit_log.groupBy(*visit_cols)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign > 0")
        .drop("sign")
    )


def _rows_since(df: DataFrame, slot: str, lower_bounds: DataFrame) -> DataFrame:
    """Return the rows of each customer in ``lower_bounds`` at or after their minimum ``since``."""
    customer_bounds = lower_bounds.groupBy(*_CUSTOMER).agg(
        F.min("since").alias("since")
    )
    # Filter on the global lower bound so the scan can skip files from old batches.
    recent = df.filter(
        F.col(slot) >= F.lit(lower_bounds.agg(F.min("since")).first()[0])
    )
    matched = lookup_join(recent, customer_bounds, _CUSTOMER, nulls_match=True)
    return matched.filter(F.col(slot) >= F.col("since")).drop("since")


def _materialise_batch_events(batch: DataFrame, gap_seconds: int) -> DataFrame:
    """Materialise :func:`_aggregate_events` for a batch, flagging order ids that ``may_repeat``.

    A record whose order id is unique in the batch needs no aggregation, so it can skip the shuffle.
    """
    records = materialise(batch, compression="zstd")
    if fits_broadcast(records):
        return materialise(_aggregate_events(records, gap_seconds)).withColumn(
            "may_repeat", F.lit(True)
        )
    unique, possible_duplicates = split_by_duplicate_key(records, "order_id")
    grouped = materialise(
        _aggregate_events(possible_duplicates, gap_seconds)
    ).withColumn("may_repeat", F.lit(True))
    return unique.select(
        *_CUSTOMER,
        _time_slot(gap_seconds),
        "order_id",
        F.col("received_at").alias("first_at"),
        F.col("received_at").alias("last_at"),
        F.lit(1).cast("long").alias("records"),
        F.lit(False).alias("may_repeat"),
    ).unionByName(grouped)


def _time_slot(gap_seconds: int) -> Column:
    elapsed = F.col("received_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    slot = F.floor(F.floor(elapsed.cast("decimal(20,6)")) / gap_seconds)
    return slot.cast("long").alias("slot")


def _aggregate_events(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate by customer, order and time ``slot``. A slot is too short to hold two visits."""
    return records.groupBy(*_CUSTOMER, _time_slot(gap_seconds), "order_id").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("records"),
    )


def _sessionise(
    stored_visits: DataFrame, new: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the segments (new slots and stored visits) of each changed visit, with a ``visit_no``.

    The windows process one row per slot or visit, regardless of the customer's record count.
    ``is_alone`` flags a new slot that is the only segment of its visit.
    """
    slots = new.groupBy(*_CUSTOMER, F.col("slot").alias("first_slot")).agg(
        F.min("first_at").alias("visit_start"),
        F.max("last_at").alias("visit_end"),
        F.sum("records").alias("records"),
        F.nullif(F.count("slot"), F.lit(0)).alias("orders"),
    )
    customer_window = Window.partitionBy(*_CUSTOMER).orderBy("visit_start", "is_stored")
    visit_window = Window.partitionBy(*_VISIT)
    previous_end = F.max("visit_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    size_window = visit_window.orderBy(
        F.desc("is_stored"), F.desc("orders"), "visit_start"
    )
    return (
        stored_visits.unionByName(slots, allowMissingColumns=True)
        .withColumn("is_stored", F.isnotnull("last_slot"))
        .withColumn("last_slot", F.coalesce("last_slot", "first_slot"))
        .withColumn("is_after_pause", F.col("visit_start") - previous_end > max_gap)
        .withColumn("visit_no", F.count_if("is_after_pause").over(customer_window))
        .withColumn(
            "is_absorbed", F.col("is_stored") & (F.row_number().over(size_window) > 1)
        )
        .withColumn("is_alone", F.count("*").over(visit_window) == 1)
        .withColumn("is_untouched", F.every("is_stored").over(visit_window))
        .filter(~F.col("is_untouched"))
    )


def _find_already_counted(
    sightings: DataFrame, segments: DataFrame, new: DataFrame
) -> DataFrame:
    """Find order ids already counted in a stored segment that may recur elsewhere in its visit.

    Checks the ids in the batch and, when stored visits merge, the ids of all but the largest.
    """
    order_keys = new.select(*_CUSTOMER, "order_id")
    absorbed = segments.filter("is_absorbed")
    if (min_slot := absorbed.agg(F.min("first_slot")).first()[0]) is not None:
        recent = sightings.filter(F.col("slot") >= min_slot)
        order_keys = materialise(
            order_keys.union(
                _join_events_to_segments(recent, absorbed).select(*order_keys.columns)
            )
        )
    candidates = prune_to_batch_keys(sightings, order_keys, "order_id")
    if not fits_broadcast(order_keys):
        shared_keys = intersect_keys(order_keys, candidates, "order_id")
        candidates, order_keys = (
            _prefilter_by_order_id(df, shared_keys) for df in (candidates, order_keys)
        )
    matched = join_on(
        candidates,
        order_keys.distinct(),
        order_keys.columns,
        "left_semi",
        nulls_match=True,
    )
    counted = _join_events_to_segments(
        materialise(matched), segments.filter("is_stored")
    )
    return materialise(counted.select(*_VISIT, "first_slot", "order_id").distinct())


def _prefilter_by_order_id(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Bloom-filter ``df`` by the ids in ``orders`` without a shuffle. May keep false positives."""
    return bloom.split_by_membership(
        df, F.col("order_id"), orders.select("order_id")
    ).possible


def _join_events_to_segments(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Range-join events to their enclosing segments, using an equi-join on blocks of slots."""
    first_block, last_block, event_block = (
        F.shiftright(slot, 4) for slot in ("first_slot", "last_slot", "slot")
    )
    blocks = F.explode(F.sequence(first_block, last_block)).alias("block")
    spans = segments.select(*_VISIT, "first_slot", "last_slot", blocks)
    joined = lookup_join(
        sightings.withColumn("block", event_block),
        spans,
        [*_CUSTOMER, "block"],
        nulls_match=True,
    )
    return joined.filter("slot BETWEEN first_slot AND last_slot")


def _visits(
    segments: DataFrame, new: DataFrame, already_counted: DataFrame
) -> DataFrame:
    """Aggregate segments into visits, correcting for order ids counted more than once.

    Only an id that repeats in the batch or was already counted can be double-counted.
    """
    to_merge = segments.filter(~F.col("is_alone"))
    possibly_counted = _prefilter_by_order_id(
        new.filter(~F.col("may_repeat")), already_counted
    )
    candidates = (
        new.filter("may_repeat")
        .union(possibly_counted)
        .select(*_CUSTOMER, "slot", "order_id")
    )
    newly_counted = _join_events_to_segments(
        materialise(candidates), to_merge.filter(~F.col("is_stored"))
    )
    corrections = (
        already_counted.union(newly_counted.select(*already_counted.columns))
        .groupBy(*_VISIT, "order_id")
        .agg((1 - F.count("*")).alias("orders"))
    )
    merged_visits = (
        to_merge.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*_VISIT)
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("records").alias("records"),
            F.sum("orders").alias("orders"),
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
        )
        .drop("visit_no")
    )
    return merged_visits.union(
        segments.filter("is_alone").select(*merged_visits.columns)
    )
